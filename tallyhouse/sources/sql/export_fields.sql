-- Every record but the first of each export file with a known type, as a list of values.
WITH layouts(filing_type, width, money_at) AS (
    VALUES ('filer', 20, [18, 19, 20]), ('contrib', 24, [19, 21, 23]), ('receipt', 12, [12]),
           ('expense', 12, [11]), ('debt', 12, [11])
), files AS (
    SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM export_files JOIN ${sources.catalog_raw_files} USING (file_path) JOIN layouts USING (filing_type)
), records AS (
    SELECT file_path, filing_type, year, period, width, money_at,
           unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM files
), unquoted AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS texts
    FROM records
    WHERE record_no > 0
), nulled AS (
    SELECT *, [if(word IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, word) FOR word IN texts] AS f FROM unquoted
)
SELECT file_path, filing_type, year, period, record_no, width, f, list_select(f, money_at) AS money FROM nulled

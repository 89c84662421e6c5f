WITH files AS ${sources.fragment_files},
records AS (
    SELECT filing_type, year, period, unnest(records) AS record FROM files
), contents AS (
    SELECT filing_type, year, period, count(*) AS records, count(DISTINCT nullif(record ->> 'FILERID', '')) AS filers,
           sum(list_sum([try_cast(json_extract_string(record, field) AS DECIMAL(18, 2))
                         FOR field IN CASE filing_type WHEN 'filer' THEN ['BEGINNING', 'MONETARY', 'INKIND']
                                                       WHEN 'contrib' THEN ['CONTAMT1', 'CONTAMT2', 'CONTAMT3']
                                                       WHEN 'receipt' THEN ['RECAMT']
                                                       WHEN 'expense' THEN ['EXPAMT']
                                                       ELSE ['DBTAMT'] END]))::DECIMAL(28, 2) AS amount
    FROM records
    GROUP BY filing_type, year, period
), inputs AS (
    SELECT filing_type, year, period, count(*) AS fragments, count(*) - count(records) AS unreadable
    FROM files
    GROUP BY ALL
)
SELECT inputs.*, coalesce(records, 0) AS records, coalesce(filers, 0) AS filers, amount
FROM inputs LEFT JOIN contents USING (filing_type, year, period)

WITH files AS (
    SELECT file_path, string_split(body, chr(10))[3:] AS lines
    FROM export_files
    WHERE regexp_full_match(file_path, '([^/]*/){3}readme\.txt')
), lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '^\s+|\s+$', '', 'g') AS line
    FROM files
), paragraphs AS (
    SELECT *, count(*) FILTER (line = '') OVER so_far AS paragraph, lag(line, 1, '') OVER so_far AS line_before
    FROM lines
    WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)
), rules AS (
    SELECT file_path, paragraph, min(line_no) AS rule_no, arg_min(line_before, line_no) AS title,
           row_number() OVER (PARTITION BY file_path ORDER BY paragraph)::INT AS table_no
    FROM paragraphs
    WHERE regexp_full_match(line, '-+')
    GROUP BY file_path, paragraph
), fields AS (
    SELECT *, nullif(regexp_extract(line, '^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)', 1), '') AS name,
           nullif(regexp_extract(line, '^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)', 2), '') AS sql_type
    FROM paragraphs JOIN rules USING (file_path, paragraph)
    WHERE line_no > rule_no
)
SELECT split_part(file_path, '/', 1) AS site, split_part(file_path, '/', 2) AS year,
       split_part(file_path, '/', 3) AS period, table_no, (line_no - rule_no)::INT AS field_no, title, name, sql_type,
       CASE sql_type WHEN 'VARCHAR' THEN 'object' WHEN 'INT' THEN 'int64' WHEN 'MONEY' THEN 'float64' END AS dtype,
       if(name IS NULL, line, NULL) AS bad_line
FROM fields

-- The fragments of a known type, each with its records; null if it is unreadable.
SELECT file_path, landed_at, steps[1] AS filing_type, steps[2] AS year, steps[3] AS period,
       CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
FROM (SELECT *, string_split(file_path, '/') AS steps FROM filing_fragments)
WHERE len(steps) = 4 AND steps[1] IN ('filer', 'contrib', 'receipt', 'expense', 'debt')

WITH named AS (
    SELECT *, string_split(file_path, '/') AS steps,
           lower(regexp_replace(split_part(steps[-1], '.', 1), '[0-9]', '', 'g')) AS filing_type
    FROM export_files
)
SELECT file_path, steps[-3] AS year, steps[-2] AS period, steps[-1] AS file_name, filing_type,
       filing_type IN ('filer', 'contrib', 'receipt', 'expense', 'debt') AS routed,
       strlen(body) AS size_bytes,
       array_to_string(['original'] || steps[2:-2], '/') AS rebased_dir
FROM named

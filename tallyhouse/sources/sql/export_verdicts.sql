-- Why each export file is refused; null if it is not.
WITH faults AS (
    SELECT file_path, bool_or(len(f) > width) AS too_long,
           bool_or(len([1 FOR word IN money IF NOT regexp_full_match(word, '-?[0-9]+(\.[0-9]{1,2})?')]) > 0) AS bad
    FROM ${sources.export_fields}
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN NOT routed THEN 'unknown_type'
            WHEN (length(body) - length(replace(body, '"', ''))) % 2 = 1 THEN 'unclosed_quote'
            WHEN too_long THEN 'too_many_fields'
            WHEN bad THEN 'bad_amount' END AS reason
FROM export_files JOIN ${sources.catalog_raw_files} USING (file_path) LEFT JOIN faults USING (file_path)

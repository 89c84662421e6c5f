WITH loaded AS (
    SELECT file_path, count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
    FROM ${sources.export_records}
    WHERE filerid IS NOT NULL
    GROUP BY ALL
)
SELECT file_path, CASE WHEN reason IS NULL THEN 'loaded' WHEN reason = 'unknown_type' THEN 'skipped'
                       ELSE 'rejected' END AS status,
       coalesce(records, 0) AS records, amount
FROM ${sources.export_verdicts} LEFT JOIN loaded USING (file_path)

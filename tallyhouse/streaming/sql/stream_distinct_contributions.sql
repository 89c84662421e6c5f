SELECT year, period, filerid, count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at, donor_label) FROM ${sources.contribution_rows})
WHERE filerid IS NOT NULL
GROUP BY ALL

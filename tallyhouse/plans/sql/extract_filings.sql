SELECT filing_type, year, period, filerid, count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
FROM ${sources.export_records}
WHERE filerid IS NOT NULL
GROUP BY ALL

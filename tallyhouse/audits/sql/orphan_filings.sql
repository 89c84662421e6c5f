SELECT filing_type, year, period, filerid,
       CASE WHEN filerid IS NULL THEN 'no_id'
            WHEN filerid IN (SELECT filerid FROM filer) THEN 'no_cover' ELSE 'unknown_filer' END AS reason,
       count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
FROM ${sources.stored_rows} ANTI JOIN filer USING (year, period, filerid)
WHERE filing_type <> 'filer'
GROUP BY filing_type, year, period, filerid

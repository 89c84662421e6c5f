WITH stored AS (
    SELECT filing_type, year, period, filerid, count(*) AS records, sum(amount) AS amount
    FROM ${sources.stored_rows}
    WHERE filerid IS NOT NULL
    GROUP BY ALL
)
SELECT filing_type, year, period,
       count(*) FILTER (delivered.records IS NULL) AS filers_kept,
       count(delivered.records + stored.records) AS filers_replaced,
       count(*) FILTER (stored.records IS NULL) AS filers_added,
       sum(coalesce(delivered.records, stored.records))::BIGINT AS records,
       sum(if(delivered.records IS NULL, stored.amount, delivered.amount))::DECIMAL(28, 2) AS amount
FROM stored FULL JOIN ${plans.extract_filings} delivered USING (filing_type, year, period, filerid)
GROUP BY ALL

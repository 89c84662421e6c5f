WITH donors AS (
    SELECT year, filerid, donor, zip, count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
    FROM ${sources.contribution_rows}
    WHERE is_cash AND donor IS NOT NULL
    GROUP BY ALL
)
SELECT year, filerid, row_number() OVER (PARTITION BY year, filerid ORDER BY amount DESC, donor, zip)::INT AS place,
       donor, zip, records, amount
FROM donors
WHERE amount > 0
QUALIFY place <= 10

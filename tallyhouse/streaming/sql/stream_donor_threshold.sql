WITH sums AS (
    SELECT *, sum(amount) OVER (one_donor ORDER BY landed_at, row_id)::DECIMAL(28, 2) AS amount_then,
           sum(amount) OVER one_donor::DECIMAL(28, 2) AS amount_now
    FROM ${sources.contribution_rows}
    WHERE is_cash AND donor IS NOT NULL
    WINDOW one_donor AS (PARTITION BY year, period, filerid, donor, zip)
)
SELECT year, period, filerid, donor, zip, row_id AS crossing_row_id, landed_at AS crossed_at, amount_then, amount_now
FROM sums
WHERE amount_then > 250
QUALIFY row_number() OVER (PARTITION BY year, period, filerid, donor, zip ORDER BY landed_at, row_id) = 1

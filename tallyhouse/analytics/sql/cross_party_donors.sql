WITH covers AS (
    SELECT filerid, landed_at, upper(trim(party, ' ')) AS party
    FROM filer
    QUALIFY row_number() OVER (PARTITION BY filerid, landed_at ORDER BY row_id DESC) = 1
), by_party AS (
    SELECT year, donor, zip, party, sum(amount) AS given
    FROM ${sources.contribution_rows} c ASOF JOIN covers f ON f.filerid = c.filerid AND f.landed_at <= c.landed_at
    WHERE is_cash AND amount > 0 AND donor IS NOT NULL AND party <> ''
    GROUP BY ALL
)
SELECT year, donor, zip, count(*)::INT AS parties, sum(given)::DECIMAL(28, 2) AS amount,
       first(party ORDER BY given DESC, party) AS main_party, max(given)::DECIMAL(28, 2) AS main_amount
FROM by_party
GROUP BY ALL
HAVING parties >= 2

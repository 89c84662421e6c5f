WITH described AS (
    SELECT c.year, c.filerid, c.amount, coalesce(nullif(upper(trim(p.party, ' ')), ''), 'UNKNOWN') AS party,
           coalesce(nullif(upper(trim(p.office, ' ')), ''), 'UNKNOWN') AS office
    FROM ${sources.contribution_rows} c
    LEFT JOIN ${plans.latest_filer_record} p ON p.year = c.year AND p.filer_id = c.filerid
    WHERE is_cash
)
SELECT grouping(year, party, office)::INT AS rolled_up, year, party, office, count(*) AS records,
       count(DISTINCT filerid) AS filers, sum(amount)::DECIMAL(28, 2) AS amount
FROM described
GROUP BY CUBE (year, party, office)
HAVING records > 0

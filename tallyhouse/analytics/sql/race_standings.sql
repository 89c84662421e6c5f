WITH gifts AS (
    SELECT year, filerid AS filer_id, sum(amount) AS given FROM ${sources.contribution_rows} WHERE is_cash GROUP BY ALL
), expenses AS (
    SELECT year, filerid AS filer_id, sum(expamt) AS paid FROM expense GROUP BY ALL
), contenders AS (
    SELECT year, filer_id AS filerid, office, district, party, coalesce(given, 0)::DECIMAL(28, 2) AS raised,
           coalesce(paid, 0)::DECIMAL(28, 2) AS spent
    FROM ${plans.latest_filer_record} LEFT JOIN gifts USING (year, filer_id) LEFT JOIN expenses USING (year, filer_id)
    WHERE office IS NOT NULL
)
SELECT *, rank() OVER (race ORDER BY raised DESC)::INT AS place, count(*) OVER race AS contenders,
       (max(raised) OVER race - raised)::DECIMAL(28, 2) AS behind_leader
FROM contenders
WINDOW race AS (PARTITION BY year, office, district)

WITH covers AS (SELECT * FROM filer WHERE filerid IS NOT NULL),
active AS (
    SELECT filerid, year
    FROM (SELECT filerid, min(year) AS first_year, max(year) AS final_year FROM covers GROUP BY ALL)
    JOIN (SELECT DISTINCT year FROM covers) ON year BETWEEN first_year AND final_year
)
SELECT a.filerid, a.year, count(DISTINCT c.period) FILTER (c.year = a.year) AS periods_filed,
       arg_max(c.year, c.row_id) AS last_year, arg_max(c.period, c.row_id) AS last_period
FROM active a JOIN covers c ON c.filerid = a.filerid AND c.year <= a.year
GROUP BY a.filerid, a.year
HAVING NOT bool_or(c.year = a.year AND c.period = '7') AND arg_max(coalesce(c.terminate, ''), c.row_id) <> 'Y'

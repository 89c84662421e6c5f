WITH cells AS (
    SELECT *
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, ammend, landed_at))::VARCHAR FROM filer WHERE filerid IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_id, year, period, filerid))))
)
SELECT year, period, filerid, count(*) AS covers, field,
       first(value ORDER BY row_id) AS original, last(value ORDER BY row_id) AS amended
FROM cells
GROUP BY ALL
HAVING original IS DISTINCT FROM amended

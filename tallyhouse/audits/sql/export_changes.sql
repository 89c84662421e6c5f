WITH delivered AS (
    SELECT * EXCLUDE (file_path, record_no) FROM ${sources.scan_raw_contributions} WHERE filerid IS NOT NULL
), stored AS (
    SELECT * EXCLUDE (row_id, landed_at, donor_label) FROM contrib SEMI JOIN delivered USING (year, period, filerid)
), compared AS (
    SELECT 0 AS sign, * FROM (FROM delivered INTERSECT ALL FROM stored)
    UNION ALL SELECT 1, * FROM (FROM delivered EXCEPT ALL FROM stored)
    UNION ALL SELECT -1, * FROM (FROM stored EXCEPT ALL FROM delivered)
)
SELECT year, period, filerid, count(*) FILTER (sign = 0) AS unchanged, count(*) FILTER (sign = 1) AS added,
       count(*) FILTER (sign = -1) AS removed,
       sum(sign * list_sum([0, contamt1, contamt2, contamt3]))::DECIMAL(28, 2) AS amount_change,
       CASE WHEN bool_and(sign = 1) THEN 'new' WHEN bool_and(sign = 0) THEN 'same' ELSE 'changed' END AS status
FROM compared
GROUP BY year, period, filerid

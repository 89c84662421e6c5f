WITH paid AS (SELECT row_id, filerid, expamt FROM expense WHERE filerid IS NOT NULL AND expamt > 0),
medians AS (
    SELECT filerid, list(expamt ORDER BY expamt)[(count(*) + 1) // 2] AS median_amount
    FROM paid
    GROUP BY filerid
    HAVING count(*) >= 20
), spreads AS (
    SELECT filerid, median_amount,
           list_sort(list(abs(expamt - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS median_deviation
    FROM paid JOIN medians USING (filerid)
    GROUP BY filerid, median_amount
)
SELECT * FROM paid JOIN spreads USING (filerid)
WHERE median_deviation > 0 AND expamt - median_amount > 20 * median_deviation

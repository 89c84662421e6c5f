WITH reports AS (
    SELECT DISTINCT year, period, filerid, dense_rank() OVER (PARTITION BY filerid ORDER BY year, period) AS nth
    FROM filer
    WHERE filerid IS NOT NULL AND period IN ('1', '2', '3', '4', '5', '6', '7')
), owed AS (
    SELECT filerid, nth, coalesce(upper(trim(dbtname, ' ')), '') AS creditor, sum(coalesce(dbtamt, 0)) AS later
    FROM debt JOIN reports USING (year, period, filerid)
    GROUP BY ALL
), compared AS (
    SELECT * FROM owed
    FULL JOIN (SELECT filerid, nth + 1 AS nth, creditor, later AS earlier FROM owed) USING (filerid, nth, creditor)
)
SELECT year, period, filerid, creditor, coalesce(earlier, 0)::DECIMAL(28, 2) AS previous_balance,
       coalesce(later, 0)::DECIMAL(28, 2) AS balance,
       CASE WHEN earlier IS NULL THEN 'new' WHEN later IS NULL THEN 'cleared'
            WHEN later > earlier THEN 'up' WHEN later < earlier THEN 'down' ELSE 'same' END AS movement
FROM compared JOIN reports USING (filerid, nth)

WITH covers AS (
    SELECT * FROM filer
    WHERE filerid IS NOT NULL AND period IN ('1', '2', '3', '4', '5', '6', '7')
    QUALIFY row_number() OVER (PARTITION BY year, period, filerid ORDER BY row_id DESC) = 1
), itemised AS (
    SELECT year, period, filerid, sum(coalesce(b, 0) - coalesce(d, 0)) AS net
    FROM ${plans.cash_entries}
    WHERE filing_type <> 'filer'
    GROUP BY ALL
), chained AS (
    SELECT year, period, filerid, lag(year) OVER w AS previous_year, lag(period) OVER w AS previous_period,
           lag(coalesce(beginning, 0) + coalesce(monetary, 0) + coalesce(net, 0)) OVER w::DECIMAL(28, 2) AS expected,
           beginning
    FROM covers LEFT JOIN itemised USING (year, period, filerid)
    WINDOW w AS (PARTITION BY filerid ORDER BY year, period)
)
SELECT *, (beginning - expected)::DECIMAL(28, 2) AS gap,
       CASE WHEN beginning IS NULL THEN 'unreported' WHEN beginning = expected THEN 'match' ELSE 'break' END AS status
FROM chained
WHERE previous_year IS NOT NULL

WITH covers AS (
    SELECT * FROM filer
    WHERE filerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, period, filerid ORDER BY row_id DESC) = 1
), gifts AS (
    SELECT year, filerid, sum(amount) FILTER (is_individual) AS people, sum(amount) FILTER (NOT is_individual) AS pacs,
           sum(amount) FILTER (upper(trim(state, ' ')) NOT IN ('', 'XH')) AS outside
    FROM ${sources.contribution_rows}
    WHERE is_cash
    GROUP BY ALL
)
SELECT year, filerid, coalesce(unitemised, 0)::DECIMAL(28, 2) AS small,
       coalesce(people, 0)::DECIMAL(28, 2) AS individuals, coalesce(pacs, 0)::DECIMAL(28, 2) AS committees,
       coalesce(outside, 0)::DECIMAL(28, 2) AS out_of_state, (small + individuals + committees)::DECIMAL(28, 2) AS total,
       CASE WHEN total > 0 THEN small::DOUBLE / total END AS small_share,
       CASE WHEN total > 0 THEN out_of_state::DOUBLE / total END AS out_of_state_share
FROM (SELECT year, filerid, sum(monetary) AS unitemised FROM covers GROUP BY ALL) LEFT JOIN gifts USING (year, filerid)

WITH by_filer AS (
    SELECT year, coalesce(nullif(upper(trim(state, ' ')), ''), 'UNKNOWN') AS donor_state,
           if(regexp_full_match(zip, '\d{5}'), zip[:3], 'UNKNOWN') AS zip3, filerid, count(*) AS n, sum(amount) AS given
    FROM ${sources.contribution_rows}
    WHERE is_individual
    GROUP BY ALL
), areas AS (
    SELECT year, donor_state, zip3, sum(n)::BIGINT AS records, count(*) AS filers, sum(given)::DECIMAL(28, 2) AS amount,
           first(filerid ORDER BY given DESC, filerid) AS top_filerid
    FROM by_filer
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(amount) OVER w > 0 THEN amount::DOUBLE / sum(amount) OVER w END AS year_share
FROM areas
WINDOW w AS (PARTITION BY year)

WITH gifts AS (
    SELECT *, min(year) OVER (PARTITION BY filerid, donor, zip) AS cohort_year
    FROM ${sources.contribution_rows}
    WHERE is_individual AND amount > 0 AND donor IS NOT NULL
), cohorts AS (
    SELECT filerid, cohort_year, count(DISTINCT (donor, zip)) AS cohort_size FROM gifts GROUP BY ALL
)
SELECT filerid, cohort_year, year, count(DISTINCT (donor, zip)) AS donors, cohort_size,
       sum(amount)::DECIMAL(28, 2) AS amount, donors / cohort_size AS retention
FROM gifts JOIN cohorts USING (filerid, cohort_year)
GROUP BY filerid, cohort_year, year, cohort_size

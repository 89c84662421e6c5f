WITH ties AS (
    SELECT DISTINCT filerid, donor, zip FROM ${sources.contribution_rows} WHERE is_individual AND donor IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY filerid) AS donors FROM ties
), pairs AS (
    SELECT a.filerid AS filer_a, b.filerid AS filer_b, a.donors AS donors_a, b.donors AS donors_b, count(*) AS shared
    FROM sized a JOIN sized b USING (donor, zip)
    WHERE a.filerid < b.filerid
    GROUP BY ALL
)
SELECT *, shared / (donors_a + donors_b - shared) AS jaccard
FROM pairs
WHERE shared >= 3 AND 10 * shared >= donors_a + donors_b - shared

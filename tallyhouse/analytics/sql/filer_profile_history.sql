WITH marked AS (
    SELECT *, [filername, office, district, party, address1, city, zipcode] AS profile,
           profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY filerid ORDER BY landed_at, row_id) AS is_start
    FROM filer
    WHERE filerid IS NOT NULL
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY filerid ORDER BY landed_at, row_id)::INT AS version FROM marked
), runs AS (
    SELECT filerid, version, filername, office, district, party, address1, city, zipcode, count(*) AS covers,
           min(landed_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY filerid ORDER BY version) AS valid_to FROM runs

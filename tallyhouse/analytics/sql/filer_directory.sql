WITH codes AS (
    SELECT list_name, code, first(name ORDER BY position) AS name FROM ${sources.load_code_tables} GROUP BY ALL
), latest AS (
    SELECT *, count(DISTINCT (year, period)) OVER (PARTITION BY filerid) AS reports
    FROM filer
    WHERE filerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filerid ORDER BY row_id DESC) = 1
)
SELECT filerid, year AS last_year, period AS last_period, filername, district, city,
       coalesce(terminate = 'Y', false) AS terminated, reports,
       (SELECT name FROM codes WHERE list_name = 'parties' AND code = party) AS party_name,
       (SELECT name FROM codes WHERE list_name = 'offices' AND code = office) AS office_name,
       (SELECT name FROM codes WHERE list_name = 'counties' AND code = county) AS county_name,
       (SELECT name FROM codes WHERE list_name = 'filer_types' AND code = filertype) AS filer_type_name
FROM latest

WITH summary AS ${plans.annual_summary},
fixed AS (
    SELECT ['most_recent_cycle', 'filer_name', 'filer_type', 'address1', 'address2', 'city', 'county', 'state',
            'zipcode', 'office', 'party', 'district', 'phone'] AS names
), firsts AS (
    SELECT * FROM ${plans.flattened_matrices}, fixed
    WHERE measure NOT IN ('', 'filer_id') AND NOT list_contains(names, measure)
    QUALIFY row_number() OVER (PARTITION BY year, filer_id, measure ORDER BY place) = 1
), measures AS (
    SELECT year, measure, 1 + row_number() OVER (PARTITION BY year ORDER BY measure) AS column_no
    FROM (SELECT DISTINCT year, measure FROM firsts)
)
SELECT year, filer_id, column_no::INT AS column_no, measure AS column_name, amount,
       if(amount IS NULL, nullif(value, ''), NULL) AS text_value
FROM summary JOIN measures USING (year) LEFT JOIN firsts USING (year, filer_id, measure)
UNION ALL
SELECT year, filer_id, (1 + (SELECT count(*) FROM measures WHERE measures.year = summary.year) + n)::INT, names[n], NULL,
       nullif([most_recent_cycle, filer_name, filer_type, address1, address2, city, county, state,
               zipcode, office, party, district, phone][n], '')
FROM summary, fixed, range(1, 14) AS numbers(n)

-- The cells of the readable stored matrices, with their positions.
WITH docs AS (
    SELECT split_part(file_path, '/', 1) AS year, split_part(file_path, '/', 2)[:-6] AS filer_id,
           map_entries(from_json(if(json_valid(body), body, NULL), '"MAP(VARCHAR, MAP(VARCHAR, VARCHAR))"')) AS lines
    FROM summary_docs
), lines AS (
    SELECT year, filer_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no FROM docs
)
SELECT filer_id, year, line.key AS row_label, unnest(map_keys(line.value)) AS heading,
       unnest(map_values(line.value)) AS value, row_no, generate_subscripts(map_keys(line.value), 1) AS column_no
FROM lines

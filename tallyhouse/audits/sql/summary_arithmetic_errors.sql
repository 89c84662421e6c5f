WITH cells AS (
    SELECT *, lower(heading) AS name, try_cast(translate(value, '$,', '') AS DECIMAL(18, 2)) AS amount
    FROM ${sources.summary_cells}
), figures AS (
    SELECT year, filer_id, row_label,
           max(amount) FILTER (name = 'amount brought forward from last report') AS a,
           max(amount) FILTER (name = 'total monetary contributions and receipts') AS b,
           max(amount) FILTER (name = 'total funds available') AS c,
           max(amount) FILTER (name = 'total expenditures') AS d,
           max(amount) FILTER (name = 'ending cash balance') AS e
    FROM cells
    GROUP BY ALL
), gaps AS (
    SELECT year, filer_id, unnest([abs(c - (a + b)), abs(e - (c - d))]) AS gap FROM figures
), docs AS (
    SELECT split_part(file_path, '/', 1) AS year, split_part(file_path, '/', 2)[:-6] AS filer_id FROM summary_docs
)
SELECT year, filer_id, count(gap) AS checked, count(*) FILTER (gap > 0) AS errors, max(gap)::DECIMAL(28, 2) AS largest_gap
FROM docs LEFT JOIN gaps USING (year, filer_id)
GROUP BY ALL

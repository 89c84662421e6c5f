-- One value per stored matrix and heading, with the place at which the heading first stands.
WITH cells AS ${sources.summary_cells},
regular AS (
    SELECT DISTINCT code FROM ${sources.load_code_tables} WHERE list_name = 'report_cycles' AND regular_cycle
), chosen AS (
    SELECT year, filer_id, min(row_no) FILTER (contains(row_label, 'Totals')) AS totals_no,
           coalesce(max(code), max(row_label) FILTER (length(row_label) = 1)) AS most_recent_cycle
    FROM cells LEFT JOIN regular ON code = row_label
    GROUP BY ALL
), picked AS (
    SELECT year, filer_id, heading, most_recent_cycle, min([row_no, column_no]) AS place,
           max(value) FILTER (row_no = totals_no) AS total, max(value) FILTER (row_label = most_recent_cycle) AS latest
    FROM cells JOIN chosen USING (year, filer_id)
    WHERE totals_no IS NOT NULL AND most_recent_cycle IS NOT NULL
    GROUP BY ALL
)
SELECT *, replace(lower(heading), ' ', '_') AS measure, if(total IS NULL, 'latest', 'total') AS origin,
       coalesce(total, latest) AS value, translate(coalesce(total, latest), '$,', '') AS digits,
       CASE WHEN regexp_full_match(digits, '-?[0-9]+(\.[0-9]{1,2})?') THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount
FROM picked

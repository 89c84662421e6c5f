-- A number loses its trailing zeros.
SELECT filer_id, year, row_label, heading AS measure, regexp_replace(value, '^(-?\d+)\.0$', '\1') AS value
FROM ${sources.summary_cells}

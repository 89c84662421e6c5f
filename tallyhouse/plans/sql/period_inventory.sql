WITH counted AS (
    SELECT year, period,
           count(*) FILTER (filing_type = 'filer') AS filer_rows,
           count(*) FILTER (filing_type = 'contrib') AS contrib_rows,
           count(*) FILTER (filing_type = 'receipt') AS receipt_rows,
           count(*) FILTER (filing_type = 'expense') AS expense_rows,
           count(*) FILTER (filing_type = 'debt') AS debt_rows,
           string_agg(DISTINCT filing_type, ',' ORDER BY filing_type) AS present_types
    FROM ${sources.stored_rows}
    WHERE filerid IS NOT NULL
    GROUP BY ALL
), lacking AS (
    SELECT *, [kind FOR kind IN ['contrib', 'expense', 'filer', 'receipt'] IF NOT contains(present_types, kind)] AS kinds
    FROM counted
)
SELECT * EXCLUDE (kinds), coalesce(array_to_string(kinds, ','), '') AS missing_types, len(kinds) = 0 AS complete
FROM lacking

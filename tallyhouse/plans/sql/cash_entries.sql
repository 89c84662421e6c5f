-- What each stored row adds to items A, B and D of its report.
SELECT * FROM (
    SELECT 'filer' AS filing_type, year, period, filerid, landed_at, beginning AS a, monetary AS b, NULL AS d FROM filer
    UNION ALL SELECT 'contrib', year, period, filerid, landed_at, NULL, if(is_cash, amount, NULL), NULL
              FROM ${sources.contribution_rows}
    UNION ALL SELECT 'receipt', year, period, filerid, landed_at, NULL, recamt, NULL FROM receipt
    UNION ALL SELECT 'expense', year, period, filerid, landed_at, NULL, NULL, expamt FROM expense
)
WHERE filerid IS NOT NULL

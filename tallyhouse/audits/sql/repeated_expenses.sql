SELECT row_id, filerid, payee, expamt, paid_on, lag(row_id) OVER w AS previous_row_id,
       (paid_on - lag(paid_on) OVER w)::INT AS days_apart,
       year = lag(year) OVER w AND period = lag(period) OVER w AS same_report
FROM ${sources.expense_rows}
WHERE filerid IS NOT NULL AND expamt > 0 AND paid_on IS NOT NULL AND payee IS NOT NULL
WINDOW w AS (PARTITION BY filerid, payee, expamt ORDER BY paid_on, row_id)
QUALIFY days_apart <= 7

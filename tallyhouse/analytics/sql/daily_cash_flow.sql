WITH flows(filerid, flow_date, inflow, outflow) AS (
    SELECT filerid, given_on, amount, 0 FROM ${sources.contribution_slots} WHERE is_cash
    UNION ALL SELECT filerid, try_strptime(recdate, '%Y%m%d')::DATE, recamt, 0 FROM receipt
              WHERE regexp_full_match(recdate, '(19|20)\d{6}')
    UNION ALL SELECT filerid, paid_on, 0, expamt FROM ${sources.expense_rows}
), days AS (
    SELECT filerid, flow_date, sum(inflow)::DECIMAL(28, 2) AS money_in, sum(outflow)::DECIMAL(28, 2) AS money_out
    FROM flows
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(money_in - money_out) OVER w::DECIMAL(28, 2) AS running_net,
       sum(money_in) OVER (w RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)::DECIMAL(28, 2) AS money_in_30d
FROM days
WINDOW w AS (PARTITION BY filerid ORDER BY flow_date)

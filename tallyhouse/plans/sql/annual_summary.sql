WITH firsts AS (
    SELECT * FROM ${plans.flattened_matrices}
    QUALIFY row_number() OVER (PARTITION BY year, filer_id, measure ORDER BY place) = 1
), wide AS (
    SELECT year, filer_id,
           max(amount) FILTER (measure = 'total_expenditures') AS total_expenditures,
           max(amount) FILTER (measure = 'total_monetary_contributions_and_receipts')
               AS total_monetary_contributions_and_receipts,
           max(amount) FILTER (measure = 'value_of_inkind_contributions_received')
               AS value_of_inkind_contributions_received,
           max(amount) FILTER (measure = 'amount_brought_forward_from_last_report')
               AS amount_brought_forward_from_last_report,
           max(amount) FILTER (measure = 'ending_cash_balance') AS ending_cash_balance,
           max(amount) FILTER (measure = 'total_funds_available') AS total_funds_available,
           max(amount) FILTER (measure = 'unpaid_debts_and_obligations') AS unpaid_debts_and_obligations,
           most_recent_cycle
    FROM firsts
    GROUP BY ALL
), profiles AS (
    SELECT * EXCLUDE (year, row_id) FROM ${plans.latest_filer_record} WHERE year = '2014'
)
SELECT * FROM wide LEFT JOIN profiles USING (filer_id)

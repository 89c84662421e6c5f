WITH through_csv AS (
    SELECT * REPLACE (
        nullif(filer_name, '') AS filer_name, nullif(filer_type, '') AS filer_type, nullif(address1, '') AS address1,
        nullif(address2, '') AS address2, nullif(city, '') AS city, nullif(county, '') AS county,
        nullif(state, '') AS state, nullif(zipcode, '') AS zipcode, nullif(office, '') AS office,
        nullif(party, '') AS party, nullif(district, '') AS district, nullif(phone, '') AS phone)
    FROM ${plans.annual_summary}
)
SELECT * REPLACE (most_recent_cycle::INT AS most_recent_cycle, filer_type::INT AS filer_type, district::INT AS district)
FROM through_csv
WHERE list_count([total_expenditures, total_monetary_contributions_and_receipts, value_of_inkind_contributions_received,
                  amount_brought_forward_from_last_report, ending_cash_balance, total_funds_available,
                  unpaid_debts_and_obligations]) = 7
  AND len([1 FOR word IN [most_recent_cycle, filer_type, district] IF NOT regexp_full_match(word, '[0-9]{1,9}')]) = 0
  AND greatest(length(filer_id) - 9, length(filer_name) - 114, length(address1) - 47, length(address2) - 30,
               length(city) - 19, length(county) - 4, length(state) - 4, length(office) - 4, length(party) - 4,
               length(zipcode) - 10, length(phone) - 10) <= 0

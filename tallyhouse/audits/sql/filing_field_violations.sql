WITH stored AS ${sources.stored_rows},
dated(filing_type, row_id, date_field, typed_date, amount_field, amount) AS (
    SELECT 'contrib', row_id, 'contdate1', contdate1, 'contamt1', contamt1 FROM contrib
    UNION ALL SELECT 'contrib', row_id, 'contdate2', contdate2, 'contamt2', contamt2 FROM contrib
    UNION ALL SELECT 'contrib', row_id, 'contdate3', contdate3, 'contamt3', contamt3 FROM contrib
    UNION ALL SELECT 'receipt', row_id, 'recdate', recdate, 'recamt', recamt FROM receipt
    UNION ALL SELECT 'expense', row_id, 'expdate', expdate, 'expamt', expamt FROM expense
    UNION ALL SELECT 'debt', row_id, 'dbtdate', dbtdate, 'dbtamt', dbtamt FROM debt
)
SELECT filing_type, row_id, 'filerid' AS field, filerid AS value, 'missing_id' AS rule FROM stored WHERE filerid IS NULL
UNION ALL SELECT filing_type, row_id, 'eyear', eyear, 'wrong_year' FROM stored WHERE eyear <> year
UNION ALL SELECT filing_type, row_id, 'cycle', cycle, 'wrong_cycle' FROM stored WHERE cycle <> period
UNION ALL SELECT filing_type, row_id, 'zipcode', zipcode, 'bad_zip' FROM stored
          WHERE NOT regexp_full_match(zipcode, '\d{5}|\d{9}|\d{5}-\d{4}')
UNION ALL SELECT filing_type, row_id, date_field, typed_date, 'bad_date' FROM dated
          WHERE typed_date IS NOT NULL
            AND (NOT regexp_full_match(typed_date, '(19|20)\d{6}') OR try_strptime(typed_date, '%Y%m%d') IS NULL)
UNION ALL SELECT filing_type, row_id, amount_field, NULL, 'missing_amount' FROM dated
          WHERE typed_date IS NOT NULL AND amount IS NULL

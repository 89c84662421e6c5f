-- The rows of all five filing tables, with the sum of their money fields.
SELECT 'filer' AS filing_type, row_id, year, period, filerid, eyear, cycle, zipcode, landed_at,
       list_sum([beginning, monetary, inkind]) AS amount FROM filer
UNION ALL SELECT 'contrib', row_id, year, period, filerid, eyear, cycle, zipcode, landed_at,
                 list_sum([contamt1, contamt2, contamt3]) FROM contrib
UNION ALL SELECT 'receipt', row_id, year, period, filerid, eyear, cycle, zipcode, landed_at, recamt FROM receipt
UNION ALL SELECT 'expense', row_id, year, period, filerid, eyear, cycle, zipcode, landed_at, expamt FROM expense
UNION ALL SELECT 'debt', row_id, year, period, filerid, eyear, cycle, zipcode, landed_at, dbtamt FROM debt

-- Expenses with their payee and their valid date.
SELECT *, nullif(upper(trim(expname, ' ')), '') AS payee,
       CASE WHEN regexp_full_match(expdate, '(19|20)[0-9]{6}') THEN try_strptime(expdate, '%Y%m%d')::DATE END AS paid_on
FROM expense

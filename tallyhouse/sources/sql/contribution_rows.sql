-- Contribution rows with their donor and the sum of their three amounts.
SELECT *, nullif(upper(trim(contributor, ' ')), '') AS donor, coalesce(zipcode[:5], '') AS zip,
       coalesce(contamt1, 0)::DECIMAL(28, 2) + coalesce(contamt2, 0) + coalesce(contamt3, 0) AS amount,
       section IN ('IA', 'IB', 'IC', 'ID') AND filerid IS NOT NULL AS is_cash,
       section IN ('IB', 'ID') AND filerid IS NOT NULL AS is_individual
FROM contrib

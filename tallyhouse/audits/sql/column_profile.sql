WITH cells AS (
    SELECT 'filer' AS filing_type, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM filer) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'contrib', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contrib) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'receipt', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM receipt) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'expense', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM expense) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'debt', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM debt) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
)
SELECT filing_type, field, count(*) AS records, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values,
       if(is_money, NULL, count(*) FILTER (trim(value, ' ') = '')) AS blank_values,
       if(is_money, NULL, max(length(value)))::INT AS max_length,
       min(if(is_money, value, NULL)::DECIMAL(18, 2)) AS min_amount,
       max(if(is_money, value, NULL)::DECIMAL(18, 2)) AS max_amount
FROM cells JOIN ${audits.filing_fields} USING (filing_type, field)
GROUP BY filing_type, field, is_money

-- The filing fields of the five stored tables, numbered from 1.
WITH described AS (
    SELECT 'filer' AS filing_type, row_number() OVER () AS n, * FROM (DESCRIBE filer)
    UNION ALL SELECT 'contrib', row_number() OVER (), * FROM (DESCRIBE contrib)
    UNION ALL SELECT 'receipt', row_number() OVER (), * FROM (DESCRIBE receipt)
    UNION ALL SELECT 'expense', row_number() OVER (), * FROM (DESCRIBE expense)
    UNION ALL SELECT 'debt', row_number() OVER (), * FROM (DESCRIBE debt)
)
SELECT filing_type, column_name AS field, (n - 3)::INT AS position, column_type LIKE 'DECIMAL%' AS is_money
FROM described
WHERE column_name NOT IN ('row_id', 'year', 'period', 'landed_at', 'donor_label', 'purpose_label')

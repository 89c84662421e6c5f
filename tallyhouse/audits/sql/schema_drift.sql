WITH found AS (
    SELECT site, year, period, lower(title) AS filing_type, name, field_no AS found_position, sql_type AS found_type
    FROM ${plans.describe_schema_catalog}
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, year, period, lower(title), name ORDER BY table_no, field_no) = 1
), expected AS (
    SELECT site, year, period, filing_type, upper(field) AS name, position AS expected_position,
           CASE WHEN is_money THEN 'MONEY' WHEN field IN ('eyear', 'cycle') THEN 'INT' ELSE 'VARCHAR' END AS expected_type
    FROM (SELECT DISTINCT site, year, period FROM found), ${audits.filing_fields}
)
SELECT site, year, period, filing_type, name,
       CASE WHEN found_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'added'
            WHEN found_type <> expected_type THEN 'retyped'
            WHEN found_position <> expected_position THEN 'moved' END AS drift,
       expected_position, expected_type, found_position, found_type
FROM expected FULL JOIN found USING (site, year, period, filing_type, name)
WHERE drift IS NOT NULL

WITH uses(field, list_name, value, filerid) AS (
    SELECT 'party', 'parties', party, filerid FROM filer
    UNION ALL SELECT 'county', 'counties', county, filerid FROM filer
    UNION ALL SELECT 'office', 'offices', office, filerid FROM filer
    UNION ALL SELECT 'filertype', 'filer_types', filertype, filerid FROM filer
    UNION ALL SELECT 'cycle', 'report_cycles', cycle, filerid FROM filer
    UNION ALL SELECT 'section', 'report_sections', section, filerid FROM contrib
), listed AS (
    SELECT list_name, code AS value, count(*) AS listings FROM ${sources.load_code_tables} GROUP BY ALL
)
SELECT field, value, if(listings IS NULL, 'unlisted', 'ambiguous') AS problem, count(*) AS records,
       count(DISTINCT filerid) AS filers
FROM uses LEFT JOIN listed USING (list_name, value)
WHERE value IS NOT NULL AND listings IS DISTINCT FROM 1
GROUP BY ALL

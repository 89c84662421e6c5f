WITH first_fields AS (
    SELECT unnest(regexp_extract_all(body, '((?:"[^"]*"?|[^",\r\n])*)(?:"[^"]*"?|[^"\n])*\n?', 1)) AS field
    FROM export_files
    WHERE regexp_matches(file_path, '(^|/)[fF]iler\.[tT]xt$')
), ids AS (
    SELECT DISTINCT replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') AS filer_id FROM first_fields
), targets AS (
    SELECT filer_id, 'https://summary.example/totals?Filer=' || replace(url_encode(filer_id), '%20', '+') AS url,
           filer_id || '.html' AS target_path
    FROM ids
    WHERE filer_id <> ''
), sized AS (
    SELECT t.*, strlen(p.body) AS landed_size, coalesce(r.remote_size, 0) AS remote_size
    FROM targets t
    LEFT JOIN summary_pages p ON p.file_path = t.target_path
    LEFT JOIN portal_responses r ON r.url = t.url
)
SELECT *, CASE WHEN landed_size IS NULL THEN 'fetch_new'
               WHEN landed_size <> remote_size THEN 'fetch_changed' ELSE 'cached' END AS action
FROM sized

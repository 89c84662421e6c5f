WITH files AS (
    SELECT string_split(file_path, '/')[-4] AS site, year, period, filing_type, landed_at,
           filing_type IN ('contrib', 'expense', 'filer', 'receipt') AS is_required,
           min(landed_at) OVER (PARTITION BY site, year, period, filing_type) AS type_since
    FROM export_files JOIN ${sources.catalog_raw_files} USING (file_path)
), folders AS (
    SELECT site, year, period, count(*) AS files, list(filing_type) AS kinds,
           if(count(DISTINCT filing_type) FILTER (is_required) = 4, max(type_since) FILTER (is_required), NULL) AS ready_at,
           list(if(is_required, landed_at, NULL)) AS arrivals
    FROM files
    GROUP BY site, year, period
)
SELECT site, year, period, files,
       coalesce(array_to_string([kind FOR kind IN ['contrib', 'expense', 'filer', 'receipt']
                                 IF NOT list_contains(kinds, kind)], ','), '') AS missing_types,
       ready_at, len([1 FOR arrival IN arrivals IF arrival > ready_at]) AS files_after_ready
FROM folders

WITH outputs AS (
    SELECT filing_type, year, period, max(landed_at) AS output_landed_at FROM ${sources.stored_rows} GROUP BY ALL
), compared AS (
    SELECT filing_type, year, period, count(*) AS fragments, output_landed_at,
           count(*) FILTER (coalesce(landed_at > output_landed_at, true)) AS newer_fragments
    FROM ${sources.fragment_files} LEFT JOIN outputs USING (filing_type, year, period)
    GROUP BY ALL
)
SELECT *, CASE WHEN output_landed_at IS NULL THEN 'pending' WHEN newer_fragments > 0 THEN 'stale' ELSE 'done' END AS status
FROM compared

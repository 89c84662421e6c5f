WITH counted AS (
    SELECT filing_type, year, period,
           coalesce(sum(len(records)) FILTER (landed_at < TIMESTAMPTZ '2015-07-01 00:00:00+00'), 0)::BIGINT AS early,
           sum(len(records))::BIGINT AS everything
    FROM ${sources.fragment_files}
    GROUP BY ALL
)
SELECT filing_type, year, period, early AS records_first, if(early > 0, early, everything) AS records_resumed,
       everything AS records_forced, early > 0 AS skipped
FROM counted
WHERE everything > 0

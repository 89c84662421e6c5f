WITH entries AS ${plans.cash_entries},
seen AS (
    SELECT 'first' AS run, * FROM entries WHERE landed_at < TIMESTAMPTZ '2014-07-01 00:00:00+00'
    UNION ALL SELECT 'final', * FROM entries
), complete AS (
    SELECT run, year, period FROM seen GROUP BY ALL HAVING count(DISTINCT filing_type) = 4
), balances AS (
    SELECT run, year, period, filerid, (list_sum([sum(a), sum(b)]) - sum(d))::DECIMAL(28, 2) AS balance
    FROM seen JOIN complete USING (run, year, period)
    GROUP BY run, year, period, filerid
    HAVING bool_or(filing_type = 'filer')
)
SELECT year, period, filerid, if(earlier.run IS NULL, 'added', 'restated') AS change,
       earlier.balance AS old_balance, later.balance AS new_balance
FROM (FROM balances WHERE run = 'final') later
LEFT JOIN (FROM balances WHERE run = 'first') earlier USING (year, period, filerid)
WHERE earlier.run IS NULL OR earlier.balance IS DISTINCT FROM later.balance

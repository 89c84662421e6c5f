WITH covers AS (
    SELECT *, count(*) OVER (PARTITION BY year, period, filerid) AS covers
    FROM filer
    WHERE filerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, period, filerid ORDER BY row_id DESC) = 1
), gifts AS (
    SELECT year, period, filerid, sum(amount) FILTER (is_cash) AS cash, sum(amount) FILTER (section IN ('IIF', 'IIG')) AS goods
    FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at, donor_label) FROM ${sources.contribution_rows})
    GROUP BY ALL
), receipts AS (
    SELECT year, period, filerid, sum(recamt) AS received
    FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at) FROM receipt)
    GROUP BY ALL
), expenses AS (
    SELECT year, period, filerid, sum(expamt) AS paid
    FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at, purpose_label) FROM expense)
    GROUP BY ALL
), debts AS (
    SELECT year, period, filerid, sum(dbtamt) AS owed
    FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at) FROM debt)
    GROUP BY ALL
)
SELECT year, period, filerid, covers, row_id AS cover_row_id, coalesce(beginning, 0)::DECIMAL(28, 2) AS brought_forward,
       list_sum([0, monetary, cash, received])::DECIMAL(28, 2) AS raised, coalesce(paid, 0)::DECIMAL(28, 2) AS spent,
       list_sum([0, beginning, monetary, cash, received, -paid])::DECIMAL(28, 2) AS ending_cash,
       list_sum([0, inkind, goods])::DECIMAL(28, 2) AS in_kind, coalesce(owed, 0)::DECIMAL(28, 2) AS debts
FROM covers
LEFT JOIN gifts USING (year, period, filerid)
LEFT JOIN receipts USING (year, period, filerid)
LEFT JOIN expenses USING (year, period, filerid)
LEFT JOIN debts USING (year, period, filerid)

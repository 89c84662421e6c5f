WITH gifts AS (
    SELECT *, row_number() OVER (PARTITION BY year, period, filerid, donor, given_on, amount ORDER BY row_id, slot) AS nth
    FROM ${sources.contribution_slots}
    WHERE amount > 0 AND given_on IS NOT NULL AND filerid IS NOT NULL AND donor IS NOT NULL
)
SELECT n.row_id, n.slot, n.filerid, n.donor, n.given_on, n.amount, f.row_id AS matched_row_id, f.slot AS matched_slot
FROM gifts n
LEFT JOIN gifts f ON f.period = CASE n.period WHEN '10' THEN '3' WHEN '11' THEN '6' ELSE '9' END
    AND f.year = n.year AND f.filerid = n.filerid AND f.donor = n.donor AND f.given_on = n.given_on
    AND f.amount = n.amount AND f.nth = n.nth
WHERE n.period IN ('10', '11', '12')

WITH RECURSIVE edges AS ${networks.committee_transfers},
reach(year, origin, reached) AS (
    SELECT year, giver, recipient FROM edges
    UNION
    SELECT r.year, origin, recipient FROM reach r JOIN edges e ON e.year = r.year AND giver = reached
), members AS (
    SELECT there.year, there.origin AS filerid, min(there.reached) AS ring_id, count(*) AS ring_size
    FROM reach there
    JOIN reach back ON back.year = there.year AND back.origin = there.reached AND back.reached = there.origin
    GROUP BY ALL
), rings AS (
    SELECT e.year, g.ring_id, sum(amount)::DECIMAL(28, 2) AS ring_amount
    FROM edges e
    JOIN members g ON g.year = e.year AND g.filerid = giver
    JOIN members r ON r.year = e.year AND r.filerid = recipient AND r.ring_id = g.ring_id
    GROUP BY ALL
)
SELECT year, filerid, ring_id, ring_size, ring_amount FROM members JOIN rings USING (year, ring_id)

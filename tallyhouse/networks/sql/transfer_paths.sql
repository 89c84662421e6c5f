WITH RECURSIVE edges AS ${networks.committee_transfers},
largest AS (
    SELECT recipient AS target FROM edges GROUP BY recipient ORDER BY sum(amount) DESC, recipient LIMIT 1
), waves(hops, frontier, seen) AS (
    SELECT 0, [target], [target] FROM largest
    UNION ALL
    SELECT hops + 1, list(DISTINCT giver), any_value(seen) || list(DISTINCT giver)
    FROM waves JOIN edges ON list_contains(frontier, recipient) AND NOT list_contains(seen, giver)
    GROUP BY hops
), reached AS (
    SELECT unnest(frontier) AS filerid, hops FROM waves
)
SELECT r.filerid, (FROM largest) AS target, r.hops,
       (SELECT min(recipient) FROM edges JOIN reached n ON n.filerid = recipient
        WHERE giver = r.filerid AND n.hops = r.hops - 1) AS next_filerid
FROM reached r

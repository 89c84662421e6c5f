SELECT filerid, upper(trim(ename, ' ')) AS employer, given_on, count(DISTINCT donor) AS donors, count(*) AS gifts,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM ${sources.contribution_slots}
WHERE is_individual AND amount > 0 AND given_on IS NOT NULL AND donor IS NOT NULL
  AND employer NOT IN ('', 'RETIRED', 'SELF-EMPLOYED', 'N/A')
GROUP BY ALL
HAVING donors >= 3

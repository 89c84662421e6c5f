SELECT year, named AS giver, filerid AS recipient, count(*) AS transfers, sum(amount)::DECIMAL(28, 2) AS amount
FROM ${sources.contribution_rows} JOIN ${networks.filer_names} ON name = donor
WHERE section IN ('IA', 'IC') AND named <> filerid
GROUP BY year, named, filerid
HAVING sum(amount) > 0

WITH names AS ${networks.filer_names},
incoming AS (
    SELECT year, named AS giver, filerid AS recipient, sum(amount)::DECIMAL(28, 2) AS received
    FROM ${sources.contribution_rows} JOIN names ON name = donor
    WHERE section IN ('IA', 'IC') AND named <> filerid
    GROUP BY ALL
), outgoing AS (
    SELECT year, filerid AS giver, named AS recipient, sum(coalesce(expamt, 0))::DECIMAL(28, 2) AS paid
    FROM ${sources.expense_rows} JOIN names ON name = payee
    WHERE named <> filerid
    GROUP BY ALL
)
SELECT year, giver, recipient, paid, received, (coalesce(received, 0) - coalesce(paid, 0))::DECIMAL(28, 2) AS gap,
       CASE WHEN received IS NULL THEN 'only_paid' WHEN paid IS NULL THEN 'only_received'
            WHEN paid = received THEN 'match' ELSE 'differs' END AS status
FROM outgoing FULL JOIN incoming USING (year, giver, recipient)

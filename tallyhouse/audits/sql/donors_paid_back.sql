SELECT p.row_id, p.filerid, p.payee, p.paid_on, p.expamt, count(*) AS gifts, sum(g.amount)::DECIMAL(28, 2) AS given,
       max(g.given_on) AS last_given_on
FROM ${sources.expense_rows} p
JOIN ${sources.contribution_slots} g ON g.filerid = p.filerid AND g.donor = p.payee
WHERE p.expamt > 0 AND g.is_cash AND g.amount > 0 AND p.paid_on - g.given_on BETWEEN 0 AND 90
GROUP BY ALL

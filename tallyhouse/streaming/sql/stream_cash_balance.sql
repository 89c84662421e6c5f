SELECT year, period, filerid, count(*) FILTER (filing_type = 'filer') AS covers, sum(a)::DECIMAL(28, 2) AS item_a,
       sum(b)::DECIMAL(28, 2) AS item_b, list_sum([sum(a), sum(b)])::DECIMAL(28, 2) AS item_c,
       sum(d)::DECIMAL(28, 2) AS item_d, (list_sum([sum(a), sum(b)]) - sum(d))::DECIMAL(28, 2) AS item_e
FROM ${plans.cash_entries}
GROUP BY year, period, filerid

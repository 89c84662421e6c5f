WITH clients AS (
    SELECT year, payee, filerid, sum(expamt) AS paid, count(*) AS payments
    FROM ${sources.expense_rows}
    WHERE filerid IS NOT NULL AND expamt IS NOT NULL AND payee IS NOT NULL
    GROUP BY ALL
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(paid) DESC, payee)::INT AS place, payee,
       sum(paid)::DECIMAL(28, 2) AS amount, sum(payments)::BIGINT AS payments, count(*) AS filers,
       first(filerid ORDER BY paid DESC, filerid) AS main_filerid, max(paid)::DECIMAL(28, 2) AS main_amount
FROM clients
GROUP BY year, payee
QUALIFY place <= 100

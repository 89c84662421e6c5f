WITH records AS (
    SELECT * FROM ${sources.export_records} WHERE filerid IS NOT NULL AND filing_type <> 'debt'
), complete AS (
    SELECT year, period FROM records GROUP BY ALL HAVING count(DISTINCT filing_type) = 4
), sums AS (
    SELECT year, period, filerid, count(*) FILTER (filing_type = 'filer') AS covers,
           sum(if(filing_type = 'filer', try_cast(money[1] AS DECIMAL(18, 2)), NULL))::DECIMAL(28, 2) AS item_a,
           sum(CASE WHEN filing_type = 'filer' THEN try_cast(money[2] AS DECIMAL(18, 2))
                    WHEN filing_type = 'receipt' THEN amount
                    WHEN filing_type = 'contrib' AND f[4] IN ('IA', 'IB', 'IC', 'ID') THEN coalesce(amount, 0)
               END)::DECIMAL(28, 2) AS item_b,
           sum(if(filing_type = 'expense', amount, NULL))::DECIMAL(28, 2) AS item_d
    FROM records JOIN complete USING (year, period)
    GROUP BY ALL
)
SELECT year, period, filerid, covers, item_a, item_b, list_sum([item_a, item_b])::DECIMAL(28, 2) AS item_c, item_d,
       (list_sum([item_a, item_b]) - item_d)::DECIMAL(28, 2) AS item_e
FROM sums
WHERE covers > 0

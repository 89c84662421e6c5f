WITH totals AS (
    SELECT *, translate(value, '$,', '') AS digits,
           CASE WHEN regexp_full_match(digits, '-?[0-9]+(\.[0-9]{1,2})?')
                THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount
    FROM ${sources.summary_cells}
    WHERE contains(row_label, 'Totals')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY year, filer_id)
), reported AS (
    SELECT year, filer_id,
           first(amount ORDER BY column_no) FILTER (lower(heading) = 'total monetary contributions and receipts')
               AS reported_raised,
           first(amount ORDER BY column_no) FILTER (lower(heading) = 'total expenditures') AS reported_spent
    FROM totals
    GROUP BY ALL
), itemised AS (
    SELECT year, filerid AS filer_id, sum(b) AS raised, sum(d) AS spent FROM ${plans.cash_entries} GROUP BY ALL
)
SELECT year, filer_id, reported_raised, coalesce(raised, 0)::DECIMAL(28, 2) AS itemised_raised,
       (reported_raised - itemised_raised)::DECIMAL(28, 2) AS raised_gap,
       reported_spent, coalesce(spent, 0)::DECIMAL(28, 2) AS itemised_spent,
       (reported_spent - itemised_spent)::DECIMAL(28, 2) AS spent_gap,
       CASE WHEN raised_gap <> 0 OR spent_gap <> 0 THEN 'differs'
            WHEN raised_gap IS NULL OR spent_gap IS NULL THEN 'unreported' ELSE 'match' END AS status
FROM reported LEFT JOIN itemised USING (year, filer_id)

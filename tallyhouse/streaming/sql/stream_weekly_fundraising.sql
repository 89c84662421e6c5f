WITH gifts AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE - given_on > 90 AS is_late
    FROM ${sources.contribution_slots}
    WHERE is_cash AND given_on IS NOT NULL
)
SELECT filerid, date_trunc('week', given_on)::DATE AS week_start, count(*) AS gifts,
       sum(amount)::DECIMAL(28, 2) AS amount, count(*) FILTER (is_late) AS late_gifts,
       sum(if(is_late, amount, 0))::DECIMAL(28, 2) AS late_amount
FROM gifts
GROUP BY ALL

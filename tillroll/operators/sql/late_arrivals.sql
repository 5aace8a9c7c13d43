-- Transactions stored more than 24 hours after they happened, per week of the sale and merchant_id;
-- the longest delay in hours is rounded half up from whole microseconds.
WITH d AS (
    SELECT merchant_id, amount, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
           CAST(epoch_us(created_at) - epoch_us(transaction_date) AS HUGEINT) AS delay_us
    FROM transactions
    WHERE transaction_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT week, merchant_id, count(*) AS late_count, CAST(sum(amount) AS DECIMAL(20,2)) AS late_amount,
       CAST(CAST((200 * max(delay_us) + 3600000000) // 7200000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
           AS max_delay_hours
FROM d WHERE delay_us > 24 * CAST(3600000000 AS HUGEINT)
GROUP BY 1, 2

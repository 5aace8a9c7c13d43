-- Exact mean of each trading-day row and up to six earlier rows (null date last).
WITH d AS (
    SELECT merchant_id, CAST(transaction_date AS DATE) AS txn_date, sum(amount) AS daily_amount
    FROM transactions WHERE status = 'completed' GROUP BY 1, 2
), w AS (
    SELECT merchant_id, txn_date, daily_amount,
           CAST(sum(daily_amount) OVER win * 100 AS HUGEINT) AS c, count(daily_amount) OVER win AS n
    FROM d
    WINDOW win AS (PARTITION BY merchant_id ORDER BY txn_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT merchant_id, txn_date, CAST(daily_amount AS DECIMAL(20,2)) AS daily_amount,
       CASE WHEN n = 0 OR c IS NULL THEN NULL
            ELSE CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS rolling_avg
FROM w

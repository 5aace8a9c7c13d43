-- Count, amount sum and exact two-place mean per calendar day and status, all transactions.
WITH g AS (
    SELECT CAST(transaction_date AS DATE) AS transaction_day, status, count(*) AS transaction_count,
           sum(amount) AS total_amount, CAST(sum(amount) * 100 AS HUGEINT) AS cents, count(amount) AS n
    FROM transactions GROUP BY 1, 2
)
SELECT transaction_day, status, transaction_count, CAST(total_amount AS DECIMAL(20,2)) AS total_amount,
       CASE WHEN n = 0 OR cents IS NULL THEN NULL
            ELSE CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS avg_amount
FROM g

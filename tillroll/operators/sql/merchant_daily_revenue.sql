-- Completed revenue per merchant_id and calendar day.
SELECT merchant_id, CAST(transaction_date AS DATE) AS txn_date, CAST(sum(amount) AS DECIMAL(20,2)) AS daily_amount
FROM transactions WHERE status = 'completed' GROUP BY 1, 2

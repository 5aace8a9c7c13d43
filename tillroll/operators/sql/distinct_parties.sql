-- Exact distinct merchants and customers per calendar day, all statuses.
SELECT CAST(transaction_date AS DATE) AS transaction_day,
       count(DISTINCT merchant_id) AS active_merchants, count(DISTINCT customer_id) AS unique_customers
FROM transactions GROUP BY 1

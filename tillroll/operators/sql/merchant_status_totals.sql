-- Per merchant_id over all statuses: counts by status, completed amount and distinct customers.
SELECT merchant_id, count(*) AS total_transactions,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'failed') AS failed_count,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_count,
       CAST(sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS gross_completed_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM transactions GROUP BY merchant_id

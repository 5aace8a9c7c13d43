-- Refunds per merchant_id (of the refunded sale) and reason.
SELECT t.merchant_id, r.reason, count(*) AS refund_count,
       CAST(sum(r.amount) AS DECIMAL(20,2)) AS refund_amount,
       count(DISTINCT r.transaction_id) AS refunded_transactions
FROM refunds r LEFT JOIN transactions t ON t.transaction_id = r.transaction_id
GROUP BY 1, 2

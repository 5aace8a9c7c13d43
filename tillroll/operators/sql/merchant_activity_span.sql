-- First and last transaction time per merchant_id, all statuses.
SELECT merchant_id, min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM transactions GROUP BY merchant_id

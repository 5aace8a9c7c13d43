-- Health check: the number of stored transactions.
SELECT count(*) AS transaction_count FROM transactions

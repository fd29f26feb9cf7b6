-- Per customer over purchases of at least 200: count, exact total, average, minimum and maximum.
SELECT cust_id, count(*) AS n,
       sum(transaction_amount)::DECIMAL(28,2) AS total_transaction_amount,
       sum(transaction_amount)::DOUBLE / count(*) AS amount_average,
       min(transaction_amount) AS min_amount,
       max(transaction_amount) AS max_amount
FROM purchases WHERE transaction_amount >= 200 AND cust_id IS NOT NULL
GROUP BY cust_id

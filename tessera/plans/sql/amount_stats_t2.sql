-- Per item count over purchases of at least 200: exact total, average, minimum and maximum.
SELECT num_of_items,
       sum(transaction_amount)::DECIMAL(28,2) AS total_transaction_amount,
       sum(transaction_amount)::DOUBLE / count(*) AS amount_average,
       min(transaction_amount) AS min_amount,
       max(transaction_amount) AS max_amount
FROM purchases WHERE transaction_amount >= 200
GROUP BY num_of_items

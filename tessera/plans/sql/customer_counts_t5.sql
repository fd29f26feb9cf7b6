-- Per customer, purchases of at least 600.
SELECT cust_id, count(*) AS transactions_count_t5 FROM purchases WHERE transaction_amount >= 600 GROUP BY cust_id

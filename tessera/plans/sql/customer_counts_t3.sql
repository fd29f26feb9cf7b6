-- Per customer, purchases of at least 200.
SELECT cust_id, count(*) AS transactions_count_t3 FROM purchases WHERE transaction_amount >= 200 GROUP BY cust_id

-- Inner join of the two per-customer counts.
WITH t3 AS (
    SELECT cust_id, count(*) AS transactions_count_t3 FROM purchases WHERE transaction_amount >= 200 GROUP BY cust_id
), t5 AS (
    SELECT cust_id, count(*) AS transactions_count_t5 FROM purchases WHERE transaction_amount >= 600 GROUP BY cust_id
)
SELECT cust_id, t3.transactions_count_t3, t5.transactions_count_t5 FROM t3 JOIN t5 USING (cust_id)

-- The low-share customers, also those with no purchase of 600 or more.
WITH t3 AS (
    SELECT cust_id, count(*) AS n3 FROM purchases WHERE transaction_amount >= 200 AND cust_id IS NOT NULL GROUP BY cust_id
), t5 AS (
    SELECT cust_id, count(*) AS n5 FROM purchases WHERE transaction_amount >= 600 GROUP BY cust_id
)
SELECT cust_id, n3 AS transactions_count_t3, coalesce(n5, 0) AS transactions_count_t5
FROM t3 LEFT JOIN t5 USING (cust_id) WHERE coalesce(n5, 0) * 5 < n3

-- Customers whose purchases of 600 or more, times 5, are fewer than those of 200 or more.
WITH t3 AS (
    SELECT cust_id, count(*) AS n3 FROM purchases WHERE transaction_amount >= 200 GROUP BY cust_id
), t5 AS (
    SELECT cust_id, count(*) AS n5 FROM purchases WHERE transaction_amount >= 600 GROUP BY cust_id
)
SELECT cust_id FROM t3 JOIN t5 USING (cust_id) WHERE n5 * 5 < n3

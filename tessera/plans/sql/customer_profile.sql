-- Per customer over the latest delivery of each transaction.
WITH latest AS (
    SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
)
SELECT cust_id, count(*) AS n_purchases,
       sum(transaction_amount)::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (WHERE transaction_amount >= 200) AS n_at_least_200,
       count(*) FILTER (WHERE transaction_amount >= 600) AS n_at_least_600,
       (count(*) FILTER (WHERE transaction_amount >= 600) >= 1
        AND 5 * count(*) FILTER (WHERE transaction_amount >= 600) < count(*) FILTER (WHERE transaction_amount >= 200))
           AS low_share
FROM latest WHERE cust_id IS NOT NULL GROUP BY cust_id

-- Purchases and totals per item count and amount band.
SELECT num_of_items,
       CASE WHEN transaction_amount IS NULL THEN 'unknown'
            WHEN transaction_amount < 200 THEN 'below_200'
            WHEN transaction_amount < 600 THEN '200_to_600'
            ELSE '600_plus' END AS band,
       count(*) AS n,
       sum(transaction_amount)::DECIMAL(28,2) AS total
FROM purchases GROUP BY ALL

-- The latest delivery of each transaction.
SELECT trans_id, cust_id, transaction_amount, num_of_items, description, purchased_at, loaded_at
FROM purchases
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1

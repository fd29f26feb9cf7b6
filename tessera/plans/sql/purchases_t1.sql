-- Purchases of at least 200.
SELECT trans_id, cust_id, transaction_amount, num_of_items, description, purchased_at, loaded_at
FROM purchases WHERE transaction_amount >= 200

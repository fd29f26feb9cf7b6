-- One copy of each distinct purchase row.
SELECT DISTINCT trans_id, cust_id, transaction_amount, num_of_items, description, purchased_at, loaded_at
FROM purchases

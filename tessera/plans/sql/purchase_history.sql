WITH v AS (SELECT DISTINCT ON (trans_id, loaded_at) * FROM purchases)
SELECT trans_id, (row_number() OVER w)::INT AS version, cust_id, transaction_amount, num_of_items, description, purchased_at,
  loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY trans_id ORDER BY loaded_at)

WITH l AS (
  SELECT DISTINCT ON (trans_id) * FROM purchases ORDER BY trans_id, loaded_at DESC
), c AS (
  SELECT cust_id, coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_amount
  FROM l WHERE cust_id IS NOT NULL GROUP BY cust_id
), r AS (
  SELECT cust_id, row_number() OVER w AS rank, total_amount, (sum(total_amount) OVER w)::DECIMAL(38, 2) AS running_total
  FROM c WINDOW w AS (ORDER BY total_amount DESC, cust_id)
)
SELECT *, running_total::DOUBLE / nullif((SELECT sum(total_amount) FROM c), 0)::DOUBLE AS running_share FROM r

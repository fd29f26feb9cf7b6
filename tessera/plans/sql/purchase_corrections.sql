-- Transactions delivered in two or more versions, with the first and latest amount.
WITH versions AS (
    SELECT DISTINCT trans_id, loaded_at, transaction_amount FROM purchases
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at) AS first_rank,
              row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) AS last_rank,
              count(*) OVER (PARTITION BY trans_id) AS versions
    FROM versions
)
SELECT f.trans_id, f.versions, f.transaction_amount AS first_amount, l.transaction_amount AS latest_amount,
       f.loaded_at AS first_loaded_at, l.loaded_at AS latest_loaded_at
FROM ordered f JOIN ordered l ON l.trans_id = f.trans_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2

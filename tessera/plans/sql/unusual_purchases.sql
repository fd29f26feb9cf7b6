-- History by a self-join; the limit is compared in whole hundredths: n * a - s > 3 * sqrt(n * q - s * s).
WITH latest AS (
    SELECT DISTINCT trans_id, cust_id, purchased_at, transaction_amount,
           CAST(transaction_amount * 100 AS HUGEINT) AS cents
    FROM purchases p
    WHERE loaded_at = (SELECT max(loaded_at) FROM purchases q WHERE q.trans_id = p.trans_id)
      AND cust_id IS NOT NULL AND transaction_amount IS NOT NULL
),
compared AS (
    SELECT a.trans_id, a.cust_id, a.purchased_at, a.transaction_amount, a.cents,
           count(*) AS n, CAST(sum(b.cents) AS HUGEINT) AS s, CAST(sum(b.cents * b.cents) AS HUGEINT) AS q
    FROM latest a JOIN latest b ON a.cust_id = b.cust_id AND b.purchased_at < a.purchased_at
    GROUP BY ALL
)
SELECT trans_id, cust_id, purchased_at, transaction_amount, n AS n_before, s / n / 100.0 AS mean_before
FROM compared
WHERE n >= 10 AND n * cents > s AND (n * cents - s) * (n * cents - s) > 9 * (n * q - s * s)

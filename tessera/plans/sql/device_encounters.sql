WITH r AS (
  SELECT DISTINCT ON (point_id) point_id, source_id, x::DOUBLE AS x, y::DOUBLE AS y, recorded_at AS t
  FROM points WHERE isfinite(x) AND isfinite(y)
), cut AS (SELECT *, floor(epoch_us(t) / 300000000)::BIGINT AS slot FROM r)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS n_encounters, min(least(a.t, b.t)) AS first_at
FROM (SELECT *, unnest([slot - 1, slot, slot + 1]) AS met FROM cut) a
JOIN cut b ON a.met = b.slot AND a.source_id < b.source_id
WHERE abs(a.x - b.x) <= 50 AND abs(a.y - b.y) <= 50 AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 300000000
GROUP BY 1, 2

WITH p AS (
  SELECT DISTINCT ON (point_id) point_id, source_id, recorded_at,
    least(trunc(x)::BIGINT // 500, 19) * 20 + least(trunc(y)::BIGINT // 500, 19) + 1 AS cell
  FROM points
  WHERE NOT isnan(x) AND NOT isnan(y) AND x > -500 AND x < 10500 AND y > -500 AND y < 10500
), t AS (SELECT *, lag(cell) OVER (PARTITION BY source_id ORDER BY recorded_at, point_id) AS before FROM p)
SELECT before AS from_cell, cell AS to_cell, count(*) AS n_moves, count(DISTINCT source_id) AS n_devices
FROM t WHERE before <> cell GROUP BY ALL

-- Points per occupied coarse cell.
WITH accepted AS (
    SELECT point_id, source_id, recorded_at, x, y
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
      AND x > -500 AND x < 10000 + 500 AND y > -500 AND y < 10000 + 500
),
placed AS (
    SELECT *,
           least(trunc(x)::BIGINT // 500, 20 - 1) AS cx,
           least(trunc(y)::BIGINT // 500, 20 - 1) AS cy
    FROM accepted
)
SELECT cx * 20 + cy + 1 AS cell_id, cx, cy, count(*) AS point_count FROM placed GROUP BY cx, cy

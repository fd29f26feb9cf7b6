-- Coarse cell counts after five steps of 3 x 3 neighbourhood averaging, every cell.
WITH accepted AS (
    SELECT x, y
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
      AND x > -500 AND x < 10000 + 500 AND y > -500 AND y < 10000 + 500
),
placed AS (
    SELECT *,
           least(trunc(x)::BIGINT // 500, 20 - 1) AS cx,
           least(trunc(y)::BIGINT // 500, 20 - 1) AS cy
    FROM accepted
),
counts AS (
    SELECT cx, cy, count(*) AS point_count FROM placed GROUP BY cx, cy
),
grid AS (
    SELECT a.range AS cx, b.range AS cy,
           ((1 + (a.range > 0)::INT + (a.range < 19)::INT) * (1 + (b.range > 0)::INT + (b.range < 19)::INT) - 1) AS degree
    FROM range(0, 20) a, range(0, 20) b
),
v0 AS (
    SELECT g.cx, g.cy, coalesce(c.point_count, 0)::DOUBLE AS v FROM grid g LEFT JOIN counts c USING (cx, cy)
),
v1 AS (
    SELECT c.cx, c.cy, sum(p.v) / (1 + c.degree) AS v
    FROM grid c JOIN v0 p ON abs(p.cx - c.cx) <= 1 AND abs(p.cy - c.cy) <= 1
    GROUP BY c.cx, c.cy, c.degree
),
v2 AS (
    SELECT c.cx, c.cy, sum(p.v) / (1 + c.degree) AS v
    FROM grid c JOIN v1 p ON abs(p.cx - c.cx) <= 1 AND abs(p.cy - c.cy) <= 1
    GROUP BY c.cx, c.cy, c.degree
),
v3 AS (
    SELECT c.cx, c.cy, sum(p.v) / (1 + c.degree) AS v
    FROM grid c JOIN v2 p ON abs(p.cx - c.cx) <= 1 AND abs(p.cy - c.cy) <= 1
    GROUP BY c.cx, c.cy, c.degree
),
v4 AS (
    SELECT c.cx, c.cy, sum(p.v) / (1 + c.degree) AS v
    FROM grid c JOIN v3 p ON abs(p.cx - c.cx) <= 1 AND abs(p.cy - c.cy) <= 1
    GROUP BY c.cx, c.cy, c.degree
),
v5 AS (
    SELECT c.cx, c.cy, sum(p.v) / (1 + c.degree) AS v
    FROM grid c JOIN v4 p ON abs(p.cx - c.cx) <= 1 AND abs(p.cy - c.cy) <= 1
    GROUP BY c.cx, c.cy, c.degree
)
SELECT cx * 20 + cy + 1 AS cell_id, v AS smoothed FROM v5

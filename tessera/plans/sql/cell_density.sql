-- Relative density index of every occupied coarse cell, neighbours by a self-join.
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
),
counts AS (
    SELECT cx, cy, count(*) AS point_count FROM placed GROUP BY cx, cy
),
offsets AS (
    SELECT dx, dy, row_number() OVER (ORDER BY dx, dy)::INT AS pos
    FROM (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
    WHERE NOT (dx = 0 AND dy = 0)
),
neighbours AS (
    SELECT c.cx, c.cy, c.cx + o.dx AS ncx, c.cy + o.dy AS ncy, o.pos
    FROM counts c, offsets o
    WHERE c.cx + o.dx BETWEEN 0 AND 20 - 1 AND c.cy + o.dy BETWEEN 0 AND 20 - 1
),
sums AS (
    SELECT n.cx, n.cy, count(*) AS degree, coalesce(sum(k.point_count), 0)::BIGINT AS nsum
    FROM neighbours n LEFT JOIN counts k ON k.cx = n.ncx AND k.cy = n.ncy
    GROUP BY n.cx, n.cy
),
density AS (
    SELECT (c.cx * 20 + c.cy + 1) AS cell_id, c.cx, c.cy, c.point_count,
           s.degree::INT AS degree,
           (s.nsum // s.degree)::BIGINT AS neighbour_mean,
           c.point_count::DOUBLE / nullif(s.nsum // s.degree, 0) AS rdi
    FROM counts c JOIN sums s ON s.cx = c.cx AND s.cy = c.cy
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY rdi DESC NULLS LAST, cell_id)::INT AS rank FROM density
)
SELECT cell_id, cx, cy, point_count, degree, neighbour_mean, rdi FROM density

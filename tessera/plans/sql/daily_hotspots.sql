-- Per UTC day of recording, the ten coarse cells with the highest RDI that day.
WITH accepted AS (
    SELECT x, y, (recorded_at AT TIME ZONE 'UTC')::DATE AS day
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
    SELECT day, cx, cy, count(*) AS point_count FROM placed GROUP BY day, cx, cy
),
offsets AS (
    SELECT dx, dy, row_number() OVER (ORDER BY dx, dy)::INT AS pos
    FROM (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
    WHERE NOT (dx = 0 AND dy = 0)
),
sums AS (
    SELECT c.day, c.cx, c.cy, count(*) AS degree, coalesce(sum(k.point_count), 0)::BIGINT AS nsum
    FROM counts c JOIN offsets o ON c.cx + o.dx BETWEEN 0 AND 19 AND c.cy + o.dy BETWEEN 0 AND 19
    LEFT JOIN counts k ON k.day = c.day AND k.cx = c.cx + o.dx AND k.cy = c.cy + o.dy
    GROUP BY c.day, c.cx, c.cy
),
density AS (
    SELECT c.day, c.cx * 20 + c.cy + 1 AS cell_id, c.point_count, (s.nsum // s.degree)::BIGINT AS neighbour_mean,
           c.point_count::DOUBLE / nullif(s.nsum // s.degree, 0) AS rdi
    FROM counts c JOIN sums s ON s.day = c.day AND s.cx = c.cx AND s.cy = c.cy
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY rdi DESC NULLS LAST, cell_id)::INT AS rank FROM density
)
SELECT day, rank, cell_id, point_count, neighbour_mean, rdi FROM ranked WHERE rank <= 10

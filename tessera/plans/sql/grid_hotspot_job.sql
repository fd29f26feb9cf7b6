-- The coarse hotspot report from the landed point lines.
WITH split_lines AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM point_lines
    WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
),
typed AS (
    SELECT file_name, line_no, f,
           CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(f[1]) AS FLOAT) END AS x,
           CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(f[2]) AS FLOAT) END AS y
    FROM split_lines
),
points AS (
    SELECT file_name, line_no, x, y FROM typed
    WHERE len(f) = 2 AND x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
),
accepted AS (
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
),
edges AS (
    SELECT r.cell_id, r.rank, r.rdi, o.pos,
           ((r.cx + o.dx) * 20 + (r.cy + o.dy) + 1) AS neighbour_id,
           d.point_count AS n_count, d.rdi AS n_rdi
    FROM ranked r
    JOIN offsets o ON r.cx + o.dx BETWEEN 0 AND 20 - 1 AND r.cy + o.dy BETWEEN 0 AND 20 - 1
    LEFT JOIN density d ON d.cx = r.cx + o.dx AND d.cy = r.cy + o.dy
    WHERE r.rank <= 50
),
texts AS (
    SELECT e.*, CASE WHEN n_count IS NULL THEN '0.0000'
                 WHEN n_rdi IS NULL THEN 'null'
                 ELSE ((20000 * n_count + d2.neighbour_mean) // (2 * d2.neighbour_mean) // 10000)::VARCHAR || '.' ||
                      lpad(((20000 * n_count + d2.neighbour_mean) // (2 * d2.neighbour_mean) % 10000)::VARCHAR, 4, '0') END AS r
    FROM edges e LEFT JOIN density d2 ON d2.cell_id = e.neighbour_id
)
SELECT 'grid_' || cell_id AS label, rdi,
       string_agg('grid_' || neighbour_id, '/' ORDER BY pos) AS neighbours,
       string_agg(r, '/' ORDER BY pos) AS neighbours_rdi
FROM texts GROUP BY cell_id, rdi

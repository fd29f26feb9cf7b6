-- RDI of every occupied cell of every grid configuration.
WITH specs AS (
    SELECT spec_id, cell_size AS w, x_range AS xr, y_range AS yr, cell_order, top_k,
           x_range // cell_size AS nx, y_range // cell_size AS ny
    FROM grid_specs
),
placed AS (
    SELECT s.spec_id, least(trunc(p.x)::BIGINT // s.w, s.nx - 1) AS cx, least(trunc(p.y)::BIGINT // s.w, s.ny - 1) AS cy
    FROM points p, specs s
    WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND NOT isnan(p.x) AND NOT isnan(p.y)
      AND p.x > -s.w AND p.x < s.xr + s.w AND p.y > -s.w AND p.y < s.yr + s.w
),
counts AS (
    SELECT spec_id, cx, cy, count(*) AS point_count FROM placed GROUP BY ALL
),
offsets AS (
    SELECT dx, dy, row_number() OVER (ORDER BY dx, dy)::INT AS pos
    FROM (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
    WHERE NOT (dx = 0 AND dy = 0)
),
sums AS (
    SELECT c.spec_id, c.cx, c.cy, count(*) AS degree, coalesce(sum(k.point_count), 0)::BIGINT AS nsum
    FROM counts c JOIN specs s USING (spec_id) JOIN offsets o
      ON c.cx + o.dx BETWEEN 0 AND s.nx - 1 AND c.cy + o.dy BETWEEN 0 AND s.ny - 1
    LEFT JOIN counts k ON k.spec_id = c.spec_id AND k.cx = c.cx + o.dx AND k.cy = c.cy + o.dy
    GROUP BY c.spec_id, c.cx, c.cy
),
density AS (
    SELECT c.spec_id, s.top_k,
           CASE WHEN s.cell_order = 'x_major' THEN c.cx * s.ny + c.cy + 1 ELSE c.cy * s.nx + c.cx + 1 END AS cell_id,
           c.cx, c.cy, c.point_count, u.degree::INT AS degree, (u.nsum // u.degree)::BIGINT AS neighbour_mean,
           c.point_count::DOUBLE / nullif(u.nsum // u.degree, 0) AS rdi
    FROM counts c JOIN specs s USING (spec_id) JOIN sums u ON u.spec_id = c.spec_id AND u.cx = c.cx AND u.cy = c.cy
)
SELECT spec_id, cell_id, cx, cy, point_count, degree, neighbour_mean, rdi FROM density

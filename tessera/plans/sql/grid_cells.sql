-- Every cell of every grid configuration.
WITH dims AS (
    SELECT spec_id, cell_size AS w, cell_order, x_range // cell_size AS nx, y_range // cell_size AS ny FROM grid_specs
),
cells AS (
    SELECT d.*, a.cx, b.cy
    FROM dims d, LATERAL (SELECT range AS cx FROM range(0, d.nx)) a, LATERAL (SELECT range AS cy FROM range(0, d.ny)) b
)
SELECT spec_id,
       CASE WHEN cell_order = 'x_major' THEN cx * ny + cy + 1 ELSE cy * nx + cx + 1 END AS cell_id,
       cx, cy, cx * w AS x1, cy * w AS y1, cx * w + w AS x2, cy * w + w AS y2,
       'grid_' || (CASE WHEN cell_order = 'x_major' THEN cx * ny + cy + 1 ELSE cy * nx + cx + 1 END) AS label
FROM cells

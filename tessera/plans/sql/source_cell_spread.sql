-- Per device: rows, accepted rows, distinct coarse cells and the busiest cell.
WITH accepted AS (
    SELECT source_id, x, y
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
per_cell AS (
    SELECT source_id, cx * 20 + cy + 1 AS cell_id, count(*) AS n FROM placed GROUP BY ALL
),
best AS (
    SELECT source_id, cell_id AS top_cell,
           row_number() OVER (PARTITION BY source_id ORDER BY n DESC, cell_id) AS rn
    FROM per_cell
),
totals AS (
    SELECT source_id, count(*) AS n_rows FROM points GROUP BY source_id
)
SELECT t.source_id, t.n_rows,
       coalesce((SELECT sum(n) FROM per_cell p WHERE p.source_id = t.source_id), 0)::BIGINT AS n_accepted,
       (SELECT count(*) FROM per_cell p WHERE p.source_id = t.source_id) AS n_cells,
       b.top_cell
FROM totals t LEFT JOIN best b ON b.source_id = t.source_id AND b.rn = 1

-- Points per coarse cell, border points counting in every cell they touch.
WITH truncated AS (
    SELECT point_id, try_cast(trunc(x) AS BIGINT) AS xi, try_cast(trunc(y) AS BIGINT) AS yi FROM points
),
cells AS (
    SELECT a.range AS cx, b.range AS cy FROM range(0, 20) a, range(0, 20) b
),
matches AS (
    SELECT t.point_id, c.cx * 20 + c.cy + 1 AS cell_id
    FROM truncated t JOIN cells c
      ON t.xi BETWEEN c.cx * 500 AND c.cx * 500 + 500
     AND t.yi BETWEEN c.cy * 500 AND c.cy * 500 + 500
)
SELECT cell_id, count(*) AS point_count FROM matches GROUP BY cell_id

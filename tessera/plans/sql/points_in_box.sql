-- Points whose truncated coordinates lie in the closed box [6000, 6500] x [2500, 3000].
SELECT point_id, xi, yi
FROM (SELECT point_id, try_cast(trunc(x) AS BIGINT) AS xi, try_cast(trunc(y) AS BIGINT) AS yi FROM points)
WHERE xi BETWEEN 6000 AND 6500 AND yi BETWEEN 2500 AND 3000

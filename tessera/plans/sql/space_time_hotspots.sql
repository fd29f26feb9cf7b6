WITH p AS (
  SELECT least(trunc(x)::BIGINT // 500, 19) AS cx, least(trunc(y)::BIGINT // 500, 19) AS cy,
    floor(epoch_us(recorded_at) / 86400000000)::BIGINT AS day
  FROM points
  WHERE NOT isnan(x) AND NOT isnan(y) AND x > -500 AND x < 10500 AND y > -500 AND y < 10500
), days AS (SELECT unnest(range(min(day), max(day) + 1)) AS day FROM p),
cube AS (
  SELECT a.i AS cx, b.i AS cy, d.day, count(p.day) AS x
  FROM range(20) a(i), range(20) b(i), days d
  LEFT JOIN p ON p.cx = a.i AND p.cy = b.i AND p.day = d.day
  GROUP BY ALL
), m AS (SELECT count(*)::DOUBLE AS n, avg(x) AS m, stddev_pop(x) AS s FROM cube),
near AS (
  SELECT a.cx, a.cy, a.day, any_value(a.x) AS x, count(*)::DOUBLE AS k, sum(b.x)::BIGINT AS s
  FROM cube a, (VALUES (-1), (0), (1)) dx(d), (VALUES (-1), (0), (1)) dy(d), (VALUES (-1), (0), (1)) dt(d), cube b
  WHERE b.cx = a.cx + dx.d AND b.cy = a.cy + dy.d AND b.day = a.day + dt.d
  GROUP BY ALL
), z AS (
  SELECT near.*, (near.s - m.m * k) / (m.s * sqrt((m.n * k - k * k) / (m.n - 1))) AS z FROM near, m WHERE m.s > 0
)
SELECT DATE '1970-01-01' + day::INT AS day, cx * 20 + cy + 1 AS cell_id, x AS point_count, s AS neighbourhood_count, z AS z_score
FROM z WHERE z >= 2.58

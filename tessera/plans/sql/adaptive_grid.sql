WITH RECURSIVE p AS (
  SELECT x::DOUBLE AS x, y::DOUBLE AS y FROM points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000
), lv AS (SELECT unnest(range(11)) AS level),
c AS (
  SELECT level,
    least(floor(x / (10000 / 2 ** level)), 2 ** level - 1)::BIGINT AS ix,
    least(floor(y / (10000 / 2 ** level)), 2 ** level - 1)::BIGINT AS iy,
    count(*) AS n
  FROM p, lv GROUP BY ALL
), n AS (SELECT count(*) AS total FROM p),
sq AS (
  SELECT 0 AS level, 0::BIGINT AS ix, 0::BIGINT AS iy, total AS point_count, total FROM n
  UNION ALL
  SELECT s.level + 1, 2 * s.ix + dx.d, 2 * s.iy + dy.d, coalesce(c.n, 0), s.total
  FROM sq s, (VALUES (0), (1)) dx(d), (VALUES (0), (1)) dy(d)
  LEFT JOIN c ON c.level = s.level + 1 AND c.ix = 2 * s.ix + dx.d AND c.iy = 2 * s.iy + dy.d
  WHERE s.level < 10 AND s.point_count * 1000 > s.total
)
SELECT level::INT AS level, ix, iy, 10000 / 2 ** level AS side, point_count
FROM sq WHERE level = 10 OR point_count * 1000 <= total

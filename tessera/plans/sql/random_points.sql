-- One seeded uniform integer point per points row.
WITH random_points AS (
    SELECT id,
           ('0x' || substr(md5(concat_ws(':', 42, id, 'x')), 1, 8))::BIGINT % 10000 AS x,
           ('0x' || substr(md5(concat_ws(':', 42, id, 'y')), 1, 8))::BIGINT % 10000 AS y
    FROM range(0, (SELECT count(*) FROM points)) t(id)
)
SELECT id, x, y FROM random_points

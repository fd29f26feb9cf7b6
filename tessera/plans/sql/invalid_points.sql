-- Points the coarse grid cannot place, with the reason.
SELECT point_id, source_id, x, y,
       CASE WHEN x IS NULL OR y IS NULL THEN 'null'
            WHEN isnan(x) OR isnan(y) THEN 'nan'
            ELSE 'out_of_range' END AS reason
FROM points
WHERE x IS NULL OR y IS NULL OR isnan(x) OR isnan(y)
   OR NOT (x > -500 AND x < 10500 AND y > -500 AND y < 10500)

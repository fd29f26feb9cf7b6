-- Typed 32-bit points of the good point lines, headers skipped.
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
)
SELECT file_name, line_no, x, y FROM points

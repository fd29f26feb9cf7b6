-- The first three fields of every line, apart and joined.
WITH f AS (SELECT file_name, line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM purchase_lines)
SELECT file_name, line_no, fields[1] AS f0, fields[2] AS f1, fields[3] AS f2,
       array_to_string(fields[1:3], ',') AS leading
FROM f

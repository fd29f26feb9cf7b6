-- The first ten lines in file order with their leading three fields.
WITH head AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no)::INT AS pos, line
    FROM purchase_lines ORDER BY file_name, line_no LIMIT 10
), f AS (SELECT pos, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM head)
SELECT pos, fields[1] AS f0, fields[2] AS f1, fields[3] AS f2 FROM f

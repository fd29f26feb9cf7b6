-- The distinct field values over all lines.
WITH f AS (SELECT CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM purchase_lines)
SELECT DISTINCT unnest(fields) AS token FROM f

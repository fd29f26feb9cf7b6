-- Occurrences of each field value over all lines.
WITH f AS (SELECT CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM purchase_lines), t AS (SELECT unnest(fields) AS token FROM f)
SELECT token, count(*) AS n FROM t GROUP BY token

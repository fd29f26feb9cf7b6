-- One row per comma-separated field of every line, trailing empty fields dropped.
WITH f AS (SELECT file_name, line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM purchase_lines)
SELECT file_name, line_no, i::INT AS pos, fields[i] AS token
FROM f, LATERAL (SELECT unnest(generate_series(1, len(fields))) AS i)

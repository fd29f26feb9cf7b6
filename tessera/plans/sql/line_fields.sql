-- The comma-separated fields of every line, trailing empty fields dropped.
SELECT file_name, line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM purchase_lines

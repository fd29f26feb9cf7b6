-- The first ten lines in file order.
SELECT row_number() OVER (ORDER BY file_name, line_no)::INT AS pos, file_name, line_no, line
FROM purchase_lines ORDER BY file_name, line_no LIMIT 10

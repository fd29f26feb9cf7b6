-- Lines longer than 20 characters.
SELECT file_name, line_no, line FROM purchase_lines WHERE length(line) > 20

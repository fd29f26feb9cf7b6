-- Lines other than the end-of-file marker.
SELECT file_name, line_no, line FROM purchase_lines WHERE line IS DISTINCT FROM '#eof'

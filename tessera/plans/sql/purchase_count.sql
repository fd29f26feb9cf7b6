-- Every purchase row, before any filter.
SELECT count(*) AS row_count FROM purchases

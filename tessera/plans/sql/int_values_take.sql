-- The first ten elements of the integer collection by position.
SELECT row_number() OVER (ORDER BY pos)::INT AS n, pos, value FROM int_values ORDER BY pos LIMIT 10

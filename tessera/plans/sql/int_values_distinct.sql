-- The distinct values of the integer collection.
SELECT DISTINCT value FROM int_values

-- Quarantined transaction lines per reason: the first check each bad line fails.
WITH parsed AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line_text,
           regexp_extract(regexp_replace(line, '\r$', ''),
                          '^("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*)$',
                          ['a', 'b', 'c', 'd', 'e']) AS m,
           regexp_full_match(regexp_replace(line, '\r$', ''),
                          '^("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*)$') AS five
    FROM purchase_lines
),
fields AS (
    SELECT file_name, line_no, five, line_text,
           regexp_replace(m.a, '^"(.*)"$', '\1') AS a,
           regexp_replace(m.b, '^"(.*)"$', '\1') AS b,
           trim(regexp_replace(m.c, '^"(.*)"$', '\1')) AS c,
           trim(regexp_replace(m.d, '^"(.*)"$', '\1')) AS d,
           regexp_replace(m.e, '^"(.*)"$', '\1') AS e,
           m.c AS amount_text
    FROM parsed
),
checked AS (
    SELECT file_name, line_no, five, line_text,
           CASE WHEN NOT five THEN 'field_count'
                WHEN NOT (regexp_full_match(a, '-?[0-9]+') AND try_cast(a AS BIGINT) IS NOT NULL) THEN 'trans_id'
                WHEN NOT (b = '' OR (regexp_full_match(b, '-?[0-9]+') AND try_cast(b AS BIGINT) IS NOT NULL)) THEN 'cust_id'
                WHEN NOT (regexp_full_match(c, '-?[0-9]+(\.[0-9]{0,2})?') AND try_cast(c AS DECIMAL(18,2)) IS NOT NULL) THEN 'amount'
                WHEN NOT (regexp_full_match(d, '-?[0-9]+') AND try_cast(d AS INTEGER) IS NOT NULL) THEN 'num_of_items'
           END AS reason
    FROM fields
)
SELECT reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM checked WHERE line_text <> '' AND reason IS NOT NULL GROUP BY reason

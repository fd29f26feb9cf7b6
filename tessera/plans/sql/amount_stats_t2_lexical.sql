-- T2 over the good lines with minimum and maximum of the amount text as written.
WITH parsed AS (
    SELECT file_name, line_no,
           regexp_extract(regexp_replace(line, '\r$', ''),
                          '^("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*)$',
                          ['a', 'b', 'c', 'd', 'e']) AS m,
           regexp_full_match(regexp_replace(line, '\r$', ''),
                          '^("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*)$') AS five
    FROM purchase_lines
),
fields AS (
    SELECT file_name, line_no, five,
           regexp_replace(m.a, '^"(.*)"$', '\1') AS a,
           regexp_replace(m.b, '^"(.*)"$', '\1') AS b,
           trim(regexp_replace(m.c, '^"(.*)"$', '\1')) AS c,
           trim(regexp_replace(m.d, '^"(.*)"$', '\1')) AS d,
           regexp_replace(m.e, '^"(.*)"$', '\1') AS e,
           m.c AS amount_text
    FROM parsed
),
good AS (
    SELECT file_name, line_no,
           try_cast(a AS BIGINT) AS trans_id,
           CASE WHEN b = '' THEN NULL ELSE try_cast(b AS BIGINT) END AS cust_id,
           try_cast(c AS DECIMAL(18,2)) AS transaction_amount,
           try_cast(d AS INTEGER) AS num_of_items,
           e AS description,
           amount_text
    FROM fields
    WHERE five
      AND regexp_full_match(a, '-?[0-9]+') AND try_cast(a AS BIGINT) IS NOT NULL
      AND (b = '' OR (regexp_full_match(b, '-?[0-9]+') AND try_cast(b AS BIGINT) IS NOT NULL))
      AND regexp_full_match(c, '-?[0-9]+(\.[0-9]{0,2})?') AND try_cast(c AS DECIMAL(18,2)) IS NOT NULL
      AND regexp_full_match(d, '-?[0-9]+') AND try_cast(d AS INTEGER) IS NOT NULL
)
SELECT num_of_items, count(*) AS n, sum(transaction_amount)::DECIMAL(28,2) AS total_transaction_amount,
       min(amount_text) AS min_text, max(amount_text) AS max_text
FROM good WHERE transaction_amount >= 200 GROUP BY num_of_items

WITH l AS (
  SELECT DISTINCT ON (trans_id) * FROM purchases ORDER BY trans_id, loaded_at DESC
), w AS (SELECT cust_id, date_trunc('week', purchased_at AT TIME ZONE 'UTC')::DATE AS week FROM l WHERE cust_id IS NOT NULL),
f AS (SELECT cust_id, min(week) AS cohort_week FROM w GROUP BY cust_id),
s AS (SELECT cohort_week, count(*) AS size FROM f GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_after, count(DISTINCT w.cust_id) AS n_customers,
  count(DISTINCT w.cust_id) / any_value(size) AS share
FROM w JOIN f USING (cust_id) JOIN s USING (cohort_week) GROUP BY 1, 2

-- Per device with readings more than an hour late: rows, late rows and the largest delay.
WITH d AS (
    SELECT source_id, epoch_us(received_at) - epoch_us(recorded_at) AS delay_us FROM points
)
SELECT source_id, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       (max(delay_us) // 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY source_id
HAVING count(*) FILTER (WHERE delay_us > 3600000000) > 0

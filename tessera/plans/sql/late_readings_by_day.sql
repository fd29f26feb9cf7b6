-- Per UTC day of recording: readings, those more than an hour late, and the largest delay.
WITH d AS (
    SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS day, epoch_us(received_at) - epoch_us(recorded_at) AS delay_us
    FROM points
)
SELECT day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       (max(delay_us) // 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY day

-- Per device: readings sent and the longest gap between consecutive readings, by recording time.
WITH ordered AS (
    SELECT source_id,
           epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER (PARTITION BY source_id ORDER BY recorded_at) AS gap_us
    FROM points
)
SELECT source_id, count(*) AS n_rows, (max(gap_us) // 1000000)::BIGINT AS max_gap_seconds
FROM ordered GROUP BY source_id

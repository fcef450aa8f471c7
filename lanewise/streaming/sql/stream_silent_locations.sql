WITH spans AS (
    SELECT location_id, arrived_ts AS silent_from,
           lead(arrived_ts) OVER (PARTITION BY location_id ORDER BY arrived_ts) AS resumed_at,
           max(arrived_ts) OVER () AS latest
    FROM sensor_messages
)
SELECT location_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM spans
WHERE location_id IS NOT NULL AND silent_seconds > 1800

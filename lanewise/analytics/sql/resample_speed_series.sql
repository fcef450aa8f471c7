-- uses: timed_facts
WITH slots AS (
    SELECT location_id, floor(epoch(reading_ts) / 900)::BIGINT AS slot, count(*) AS readings,
           avg(traffic_speed) AS speed
    FROM timed_facts
    WHERE traffic_speed >= 0
    GROUP BY ALL
), neighbours AS (
    SELECT *, lead(slot) OVER series - slot AS steps, lead(speed) OVER series AS next_speed
    FROM slots
    WINDOW series AS (PARTITION BY location_id ORDER BY slot)
)
SELECT location_id, to_timestamp(slot * 900) AS slot_start, readings, speed FROM slots
UNION ALL
SELECT location_id, to_timestamp((slot + step) * 900), 0, speed + (next_speed - speed) * step / steps
FROM (SELECT *, unnest(range(1, steps)) AS step FROM neighbours WHERE steps <= 4)

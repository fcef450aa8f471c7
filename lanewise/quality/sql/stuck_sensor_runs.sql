-- uses: timed_facts
WITH moments AS (
    SELECT DISTINCT {'location_id': location_id, 'traffic_volume': traffic_volume,
                     'traffic_speed': traffic_speed, 'traffic_density': traffic_density} AS signal,
           reading_ts
    FROM timed_facts
    WHERE traffic_volume + traffic_speed + traffic_density IS NOT NULL
), marked AS (
    SELECT *, reading_ts - lag(reading_ts) OVER (PARTITION BY signal ORDER BY reading_ts)
              > INTERVAL 15 MINUTE AS opens
    FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY signal ORDER BY reading_ts) AS run_no
    FROM marked
)
SELECT unnest(signal), min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS time_count
FROM numbered
GROUP BY signal, run_no
HAVING count(*) >= 4

-- uses: timed_facts
WITH hours AS (
    SELECT location_id, reading_date, reading_ts AS peak_start,
           count(*) OVER next_hour AS peak_readings, sum(traffic_volume) OVER next_hour AS peak_volume,
           sum(traffic_volume) OVER (PARTITION BY location_id, reading_date) AS day_volume
    FROM timed_facts
    WHERE traffic_volume >= 0
    WINDOW next_hour AS (PARTITION BY location_id, reading_date ORDER BY epoch_us(reading_ts)
                         RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT DISTINCT ON (location_id, reading_date) *
FROM hours
ORDER BY round(peak_volume, 6) DESC, peak_start

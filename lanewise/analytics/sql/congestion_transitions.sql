-- uses: report_rows
WITH kept AS (
    SELECT DISTINCT ON (location_id, reading_ts) *
    FROM report_rows
    WHERE congestion_level IS NOT NULL
    ORDER BY traffic_id DESC
), counted AS (
    SELECT earlier.weather_condition, earlier.congestion_level AS from_level,
           later.congestion_level AS to_level, count(*) AS transitions
    FROM kept earlier
    JOIN kept later ON later.location_id = earlier.location_id
                   AND later.reading_ts = earlier.reading_ts + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY weather_condition, from_level) AS probability
FROM counted

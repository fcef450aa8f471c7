-- uses: report_rows
SELECT weather_condition,
       count(*) FILTER (congestion_level = 'High') AS high_count,
       count(*) FILTER (congestion_level = 'Low') AS low_count,
       count(*) FILTER (congestion_level = 'Medium') AS medium_count,
       count(*) - high_count - low_count - medium_count AS other_count
FROM report_rows
WHERE weather_condition IS NOT NULL AND congestion_level IS NOT NULL
GROUP BY weather_condition

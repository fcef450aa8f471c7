-- uses: report_rows
SELECT weather_condition, floor(traffic_density / 10) * 10 AS density_from, count(*) AS readings,
       avg(traffic_speed) AS mean_speed,
       avg(traffic_volume / number_of_lanes) AS mean_volume_per_lane
FROM report_rows
WHERE weather_condition IS NOT NULL AND number_of_lanes > 0
  AND traffic_volume >= 0 AND traffic_speed >= 0 AND traffic_density >= 0
GROUP BY ALL

-- uses: report_rows
SELECT number_of_lanes, day_of_week, hour_of_day, count(*) AS readings,
       avg(traffic_volume) AS mean_volume, avg(traffic_speed) AS mean_speed,
       count(*) FILTER (congestion_level = 'High') / count(*) AS high_share
FROM report_rows
GROUP BY ALL

-- uses: report_rows
SELECT grouping(weather_condition, peak_category, congestion_level)::INTEGER AS rolled_up,
       weather_condition, peak_category, congestion_level, count(*) AS readings,
       coalesce(sum(traffic_volume), 0) AS total_volume,
       avg(delay_reduction) AS mean_delay_reduction,
       avg(queue_length_reduction) AS mean_queue_reduction
FROM report_rows
GROUP BY CUBE (weather_condition, peak_category, congestion_level)
HAVING count(*) > 0

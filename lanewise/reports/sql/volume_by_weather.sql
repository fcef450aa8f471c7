-- uses: report_rows
SELECT weather_condition, coalesce(sum(traffic_volume), 0) AS total_volume,
       row_number() OVER (ORDER BY total_volume DESC, weather_condition)::INTEGER AS sort_no
FROM report_rows
WHERE weather_condition IS NOT NULL
GROUP BY weather_condition

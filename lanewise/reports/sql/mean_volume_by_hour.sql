-- uses: report_rows
SELECT hour_of_day, avg(traffic_volume) AS mean_volume
FROM report_rows
WHERE hour_of_day IS NOT NULL
GROUP BY hour_of_day

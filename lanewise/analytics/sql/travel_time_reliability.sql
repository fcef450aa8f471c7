-- uses: report_rows
SELECT location_id, peak_category, count(*) AS readings, avg(travel_time) AS mean_travel_time,
       quantile_cont(travel_time, 0.5) AS p50_travel_time,
       quantile_cont(travel_time, 0.95) AS p95_travel_time,
       p95_travel_time / p50_travel_time AS planning_ratio
FROM report_rows
WHERE travel_time > 0
GROUP BY location_id, peak_category

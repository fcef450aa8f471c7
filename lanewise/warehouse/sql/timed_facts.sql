-- The facts that have a location and a time.
SELECT *, CAST(timezone('UTC', reading_ts) AS DATE) AS reading_date
FROM fact_traffic
JOIN dim_time USING (time_id)
WHERE reading_ts IS NOT NULL AND location_id IS NOT NULL

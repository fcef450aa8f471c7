-- uses: report_rows
WITH calendar AS (
    SELECT unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS reading_date
    FROM report_rows
), days AS (
    SELECT reading_date, count(traffic_id) AS readings, coalesce(sum(traffic_volume), 0) AS total_volume
    FROM calendar LEFT JOIN report_rows USING (reading_date)
    GROUP BY ALL
)
SELECT *, avg(total_volume) OVER (ORDER BY reading_date ROWS 6 PRECEDING) AS moving_mean,
       total_volume / nullif(lag(total_volume, 7) OVER (ORDER BY reading_date), 0) AS week_ratio
FROM days

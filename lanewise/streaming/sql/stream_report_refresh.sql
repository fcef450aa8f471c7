-- uses: report_rows
WITH labelled (summary, label, traffic_volume) AS (
    SELECT 'weather', weather_condition, traffic_volume FROM report_rows
    UNION ALL SELECT 'congestion', congestion_level, traffic_volume FROM report_rows
    UNION ALL SELECT 'peak', peak_category, traffic_volume FROM report_rows WHERE peak_category <> 'Off Peak'
)
SELECT summary, label, count(*) AS row_count, coalesce(sum(traffic_volume), 0) AS total_volume
FROM labelled
WHERE label IS NOT NULL
GROUP BY ALL

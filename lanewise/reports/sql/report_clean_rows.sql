-- uses: traffic_report_export
SELECT *
FROM traffic_report_export
WHERE traffic_volume IS NOT NULL AND traffic_speed IS NOT NULL AND traffic_density IS NOT NULL

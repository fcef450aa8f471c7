-- uses: traffic_report_export
SELECT * EXCLUDE (traffic_id, peak_category, vehicles_per_unit_density, total_emissions_estimate),
       count(*) AS row_count
FROM traffic_report_export
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL

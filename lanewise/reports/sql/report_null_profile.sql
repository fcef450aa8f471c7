-- uses: traffic_report_export
SELECT count(*) - count(COLUMNS(*)) AS "\0"
FROM traffic_report_export

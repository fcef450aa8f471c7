-- uses: replayed_messages as sensor_messages, checked_messages, report_rows
SELECT 'published' AS output_name, count(*) AS row_count, NULL::DOUBLE AS total_volume
FROM checked_messages
UNION ALL
SELECT 'malformed', count(*), NULL FROM checked_messages WHERE route = 'malformed'
UNION ALL
SELECT 'rejected', count(*), NULL FROM checked_messages WHERE route = 'rejected'
UNION ALL
SELECT 'valid', count(*), coalesce(sum(traffic_volume), 0) FROM checked_messages WHERE route = 'valid'
UNION ALL
SELECT 'alerts', count(*), coalesce(sum(traffic_volume), 0)
FROM checked_messages WHERE route = 'valid' AND traffic_speed < 5
UNION ALL
SELECT 'report', count(*), coalesce(sum(traffic_volume), 0) FROM report_rows

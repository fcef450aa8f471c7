SELECT *
FROM fact_traffic
WHERE COLUMNS(*) IS NOT NULL
ORDER BY traffic_id
LIMIT 5

-- uses: report_rows
SELECT congestion_level, coalesce(sum(traffic_volume), 0) AS total_volume,
       row_number() OVER (ORDER BY congestion_level)::INTEGER AS sort_no
FROM report_rows
WHERE congestion_level IS NOT NULL
GROUP BY congestion_level

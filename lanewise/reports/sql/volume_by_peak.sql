-- uses: report_rows
SELECT peak_category, coalesce(sum(traffic_volume), 0) AS total_volume,
       if(peak_category = 'Morning Peak', 1, 2) AS sort_no
FROM report_rows
WHERE peak_category <> 'Off Peak'
GROUP BY peak_category

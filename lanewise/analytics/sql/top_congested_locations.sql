-- uses: report_rows
WITH weeks AS (
    SELECT date_trunc('week', reading_date)::DATE AS week_start, location_id, number_of_lanes,
           population_density, count(*) AS readings,
           count(*) FILTER (congestion_level = 'High') AS high_readings
    FROM report_rows
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY high_readings / readings DESC, readings DESC, location_id
       )::INTEGER AS rank_no,
       * EXCLUDE (week_start), high_readings / readings AS high_share
FROM weeks
QUALIFY rank_no <= 10

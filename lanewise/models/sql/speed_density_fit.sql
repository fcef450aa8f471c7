WITH lines AS (
    SELECT location_id, count(*) AS readings, avg(traffic_speed) AS speed,
           avg(traffic_density) AS density,
           CASE WHEN count(DISTINCT traffic_density) < 2 THEN NULL
                WHEN count(DISTINCT traffic_speed) = 1 THEN 0
                ELSE covar_pop(traffic_speed, traffic_density) / var_pop(traffic_density)
           END AS slope
    FROM fact_traffic
    WHERE location_id IS NOT NULL AND traffic_speed >= 0 AND traffic_density >= 0
    GROUP BY location_id
)
SELECT location_id, readings, speed - slope * density AS free_flow_speed, slope,
       if(slope < -0.000001, -free_flow_speed / slope, NULL) AS jam_density
FROM lines

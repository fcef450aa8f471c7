WITH typical AS (
    SELECT location_id, median(traffic_volume) AS volume, median(traffic_speed) AS speed,
           median(traffic_density) AS density
    FROM fact_traffic
    GROUP BY location_id
), filled AS (
    SELECT traffic_id, location_id,
           [coalesce(traffic_volume, volume, (SELECT median(traffic_volume) FROM fact_traffic)),
            coalesce(traffic_speed, speed, (SELECT median(traffic_speed) FROM fact_traffic)),
            coalesce(traffic_density, density, (SELECT median(traffic_density) FROM fact_traffic))
           ] AS metrics,
           list_count([traffic_volume, traffic_speed, traffic_density]) AS present
    FROM fact_traffic LEFT JOIN typical USING (location_id)
)
SELECT traffic_id, location_id, metrics[1] AS traffic_volume, metrics[2] AS traffic_speed,
       metrics[3] AS traffic_density, (list_count(metrics) - present)::INTEGER AS filled_count
FROM filled

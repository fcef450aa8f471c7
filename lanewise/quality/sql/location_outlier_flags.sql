WITH measured AS (
    SELECT traffic_id, metric, location_id, metric_value
    FROM fact_traffic
    UNPIVOT (metric_value FOR metric IN (traffic_volume, traffic_speed, traffic_density, travel_time,
                                         delay_reduction, emission_levels, queue_length_reduction))
), quartiles AS (
    SELECT location_id, metric, quantile_disc(metric_value, 0.25) AS q1,
           quantile_disc(metric_value, 0.75) AS q3
    FROM measured
    GROUP BY ALL
)
SELECT measured.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM measured JOIN quartiles USING (location_id, metric)
WHERE metric_value < lower_fence OR metric_value > upper_fence

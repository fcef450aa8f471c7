WITH cells AS (
    FROM (
        SELECT *, 1 AS stored, 0 AS delivered FROM fact_traffic
        UNION ALL BY NAME
        SELECT *, 0 AS stored, 1 AS delivered FROM wide_readings
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (
        traffic_volume, traffic_speed, traffic_density, travel_time,
        delay_reduction, emission_levels, queue_length_reduction))
), gaps AS (
    SELECT metric,
           abs(sum(stored) OVER up_to / nullif(sum(stored) OVER whole, 0)
               - sum(delivered) OVER up_to / nullif(sum(delivered) OVER whole, 0)) AS gap
    FROM cells
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY metric), up_to AS (PARTITION BY metric ORDER BY value)
)
SELECT metric,
       count(value) FILTER (stored = 1) AS stored_values,
       count(value) FILTER (delivered = 1) AS delivered_values,
       count(*) FILTER (stored = 1 AND value IS NULL) AS stored_nulls,
       count(*) FILTER (delivered = 1 AND value IS NULL) AS delivered_nulls,
       quantile_disc(value, 0.5) FILTER (stored = 1) AS stored_median,
       quantile_disc(value, 0.5) FILTER (delivered = 1) AS delivered_median,
       (SELECT max(gap) FROM gaps WHERE gaps.metric = cells.metric) AS distance
FROM cells
GROUP BY metric

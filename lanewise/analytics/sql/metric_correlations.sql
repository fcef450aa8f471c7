-- uses: report_rows
WITH metrics AS (
    SELECT unnest(['traffic_volume', 'traffic_speed', 'traffic_density', 'travel_time',
                   'delay_reduction', 'emission_levels', 'queue_length_reduction']) AS metric
), pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b
    FROM metrics a JOIN metrics b ON a.metric < b.metric
), measured AS (
    SELECT traffic_id, metric, value
    FROM report_rows
    UNPIVOT (value FOR metric IN (traffic_volume, traffic_speed, traffic_density, travel_time,
                                  delay_reduction, emission_levels, queue_length_reduction))
), found AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS pair_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM measured a JOIN measured b ON a.traffic_id = b.traffic_id AND a.metric < b.metric
    GROUP BY ALL
)
SELECT metric_a, metric_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM pairs LEFT JOIN found USING (metric_a, metric_b)

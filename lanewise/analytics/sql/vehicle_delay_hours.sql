-- uses: report_rows
WITH usable AS (
    FROM report_rows WHERE travel_time > 0 AND traffic_volume >= 0
), free_times AS (
    SELECT location_id,
           list(travel_time ORDER BY travel_time)[(3 * count(*) + 19) // 20] AS free_flow_time
    FROM usable
    GROUP BY location_id
), days AS (
    SELECT location_id, timezone('UTC', reading_ts)::DATE AS reading_date,
           count(*) AS readings, free_flow_time,
           sum(traffic_volume * travel_time / 60) AS vehicle_hours,
           coalesce(sum(traffic_volume * (travel_time - free_flow_time) / 60)
                    FILTER (travel_time > free_flow_time), 0) AS delay_hours
    FROM usable JOIN free_times USING (location_id)
    GROUP BY ALL
)
SELECT *, delay_hours / nullif(vehicle_hours, 0) AS delay_share FROM days

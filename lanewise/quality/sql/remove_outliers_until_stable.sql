WITH RECURSIVE passes AS (
    SELECT location_id, count(*) AS rows_in, 0 AS pass, list(travel_time ORDER BY travel_time) AS kept
    FROM fact_traffic
    WHERE location_id IS NOT NULL AND travel_time IS NOT NULL
    GROUP BY location_id
    UNION ALL
    SELECT location_id, rows_in, pass + 1,
           list_filter(kept, lambda t: t BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS inside
    FROM (
        SELECT *, kept[(len(kept) + 3) // 4] AS q1, kept[(3 * len(kept) + 3) // 4] AS q3 FROM passes
    )
    WHERE len(inside) < len(kept)
)
SELECT DISTINCT ON (location_id)
       location_id, rows_in, len(kept) AS rows_kept, pass AS rounds,
       kept[1] AS min_travel_time, kept[-1] AS max_travel_time, list_avg(kept) AS mean_travel_time
FROM passes
ORDER BY pass DESC

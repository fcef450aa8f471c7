-- uses: report_rows
WITH moments AS (
    SELECT location_id, reading_ts,
           count(*) FILTER (incident_type IN ('Minor', 'Major')) > 0 AS is_disturbed,
           count(*) FILTER (incident_type = 'Major') > 0 AS is_major,
           count(*) FILTER (congestion_level = 'High') > 0 AS is_congested
    FROM report_rows
    GROUP BY ALL
), marked AS (
    SELECT *, reading_ts - lag(reading_ts) OVER (PARTITION BY location_id ORDER BY reading_ts)
              > INTERVAL 15 MINUTE AS opens
    FROM moments
    WHERE is_disturbed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY reading_ts) AS incident_no
    FROM marked
), incidents AS (
    SELECT location_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts,
           if(bool_or(is_major), 'Major', 'Minor') AS severity
    FROM numbered
    GROUP BY location_id, incident_no
)
SELECT *,
       (SELECT min(reading_ts) FROM moments
        WHERE moments.location_id = incidents.location_id AND NOT is_disturbed AND NOT is_congested
          AND reading_ts > end_ts AND reading_ts <= end_ts + INTERVAL 3 HOUR) AS recovered_ts
FROM incidents

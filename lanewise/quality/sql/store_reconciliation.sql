-- uses: valid_readings
WITH topic AS (
    SELECT * EXCLUDE (message_id, location_id, arrived_ts) FROM valid_readings
), sides AS (
    SELECT 'topic' AS side, reading_ts FROM topic
    UNION ALL SELECT 'store', reading_ts FROM stream_store
    UNION ALL SELECT 'both', reading_ts FROM (SELECT * FROM topic INTERSECT ALL SELECT * FROM stream_store)
)
SELECT timezone('UTC', reading_ts)::DATE AS reading_date,
       count(*) FILTER (side = 'topic') AS topic_rows,
       count(*) FILTER (side = 'store') AS store_rows,
       count(*) FILTER (side = 'both') AS matched_rows,
       topic_rows - matched_rows AS missing_rows, store_rows - matched_rows AS surplus_rows
FROM sides
GROUP BY reading_date

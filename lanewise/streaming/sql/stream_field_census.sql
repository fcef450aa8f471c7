-- uses: checked_messages
WITH fields AS (
    SELECT arrived_ts, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind
    FROM checked_messages
)
SELECT timezone('UTC', arrived_ts)::DATE AS arrival_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS json_type,
       field_name IN ('Timestamp', 'Traffic_Volume', 'Traffic_Speed', 'Traffic_Density', 'Travel_Time',
                      'Delay_Reduction', 'Emission_Levels', 'Queue_Length_Reduction') AS is_declared,
       count(*) AS messages, min(arrived_ts) AS first_arrived_ts
FROM fields
GROUP BY ALL

-- The well-formed messages of the older format, normalized.
WITH decoded AS (
    SELECT *, try(decode(payload)) AS text FROM legacy_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
    FROM decoded
), well_formed AS (
    SELECT *, coalesce(object ->> 'timestamp', object ->> 'Timestamp') AS time_text
    FROM objects
    WHERE object IS NOT NULL
      AND list_has_all(['VARCHAR', 'NULL'],
                       json_type(object, ['timestamp', 'Timestamp', 'speed_unit', 'direction']))
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                       json_type(object, ['Traffic_Volume', 'Traffic_Speed', 'Traffic_Density',
                                          'Time_of_Day', 'speed']))
)
SELECT message_id, location_id,
       CASE WHEN time_text >= '0001' AND regexp_full_match(time_text,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(time_text || if(regexp_matches(time_text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
       END AS reading_ts,
       TRY_CAST(object -> 'Traffic_Volume' AS DOUBLE) AS traffic_volume,
       coalesce(TRY_CAST(object -> 'Traffic_Speed' AS DOUBLE), 0) AS traffic_speed,
       TRY_CAST(object -> 'Traffic_Density' AS DOUBLE) AS traffic_density,
       TRY_CAST(object -> 'Time_of_Day' AS DOUBLE) AS time_of_day,
       TRY_CAST(object -> 'speed' AS DOUBLE) AS speed,
       coalesce(object ->> 'speed_unit', 'kmh') AS speed_unit,
       coalesce(object ->> 'direction', 'unknown') AS direction,
       if(speed_unit = 'mps', speed * 3.6, speed) AS speed_kmh,
       if(speed < 5, 'Congestion: Low Speed', NULL) AS alert_type
FROM well_formed

-- Every row of sensor_messages with its parsed values, its route, and the reason if it is refused.
WITH decoded AS (
    SELECT *, try(decode(payload)) AS text FROM sensor_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
    FROM decoded
), fields AS (
    SELECT *, object ->> 'Timestamp' AS time_text,
           json_extract(object, ['Traffic_Volume', 'Traffic_Speed', 'Traffic_Density', 'Travel_Time',
                                 'Emission_Levels', 'Delay_Reduction', 'Queue_Length_Reduction']) AS sent
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN time_text >= '0001' AND regexp_full_match(time_text,
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(time_text || if(regexp_matches(time_text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           END AS sent_ts,
           list_transform(sent, lambda value: TRY_CAST(value AS DOUBLE)) AS numbers
    FROM fields
), judged AS (
    SELECT *,
           CASE WHEN payload IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
                WHEN object IS NULL THEN 'not_object'
                WHEN list_has_any(list_transform(sent, lambda value: json_type(value)),
                                  ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_metric'
                WHEN time_text IS NOT NULL AND sent_ts IS NULL THEN 'bad_timestamp'
                WHEN time_text IS NULL THEN 'no_timestamp'
                WHEN list_count(numbers[:5]) < 5 THEN 'missing_metric'
                WHEN list_min(numbers[:5]) < 0 THEN 'negative_metric'
           END AS reason,
           CASE WHEN reason IS NULL THEN 'valid'
                WHEN reason IN ('empty', 'not_object', 'bad_metric', 'bad_timestamp') THEN 'malformed'
                ELSE 'rejected'
           END AS route,
           if(route = 'malformed', NULL, numbers) AS kept
    FROM typed
)
SELECT * EXCLUDE (time_text, sent, sent_ts, numbers, kept),
       if(route = 'malformed', NULL, sent_ts) AS reading_ts,
       kept[1] AS traffic_volume, kept[2] AS traffic_speed, kept[3] AS traffic_density,
       kept[4] AS travel_time, kept[6] AS delay_reduction, kept[5] AS emission_levels,
       kept[7] AS queue_length_reduction
FROM judged

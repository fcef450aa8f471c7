-- uses: checked_messages
-- Each object in a refused message as a message of its own, with names and numbers put right.
WITH lists AS (
    SELECT message_id, location_id,
           CASE WHEN NOT json_valid(text) THEN NULL
                WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]')
                ELSE [json(text)]
           END AS elements
    FROM checked_messages
    WHERE route <> 'valid'
), candidates AS (
    SELECT message_id, generate_subscripts(elements, 1)::INTEGER AS element_no, location_id,
           unnest(elements) AS element
    FROM lists
), members AS (
    SELECT * EXCLUDE (element), unnest(json_keys(element)) AS name,
           unnest(json_extract(element, '$.*')) AS value
    FROM candidates
    WHERE json_type(element) = 'OBJECT'
)
SELECT message_id, element_no, location_id,
       encode(json_group_object(
           field,
           if(regexp_full_match(value::VARCHAR, '"-?\d+(\.\d+)?"'),
              to_json(TRY_CAST(value ->> '$' AS DOUBLE)), value)
       )::VARCHAR) AS payload
FROM members
JOIN unnest(['Timestamp', 'Traffic_Volume', 'Traffic_Speed', 'Traffic_Density', 'Travel_Time',
             'Delay_Reduction', 'Emission_Levels', 'Queue_Length_Reduction']) AS listed(field)
  ON lower(name) = lower(field) AND strlen(name) = strlen(field)
GROUP BY message_id, element_no, location_id
HAVING count(*) = count(DISTINCT field)

-- One message for each element of each replay file that is a JSON array.
WITH arrays AS (
    SELECT file_name, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS elements
    FROM replay_files
)
SELECT file_name, generate_subscripts(elements, 1)::INTEGER AS element_no,
       encode(coalesce(unnest(elements)::VARCHAR, 'null')) AS payload
FROM arrays

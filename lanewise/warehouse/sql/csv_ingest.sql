-- uses: csv_records
SELECT file_name, 'sound' AS status, * EXCLUDE (file_name, line, is_sound)
FROM csv_records
WHERE is_sound
UNION ALL BY NAME
SELECT file_name, 'broken' AS status, line AS raw_line
FROM csv_records
WHERE NOT is_sound

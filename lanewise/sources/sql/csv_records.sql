-- Every record line of the CSV delivery, typed, and whether it is sound.
WITH files AS (
    SELECT file_name, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l <> '') AS lines
    FROM csv_files
), lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: if(regexp_full_match(c, '"([^"]|"")*"'), replace(c[2:-2], '""', '"'), c)
    ) AS cells
    FROM lines
), named AS (
    SELECT record.file_name, record.line, len(record.cells) = len(header.cells) AS is_complete,
           list_transform(
               list_transform(
                   ['Timestamp', 'Weather_Conditions', 'Traffic_Incidents', 'Congestion_Level',
                    'Number_of_Lanes', 'Population_Density', 'Traffic_Volume', 'Traffic_Speed',
                    'Traffic_Density', 'Travel_Time', 'Delay_Reduction', 'Emission_Levels',
                    'Queue_Length_Reduction'],
                   lambda name: record.cells[list_position(header.cells, name)]),
               lambda c: if(c IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, c)
           ) AS texts
    FROM split record
    JOIN split header ON header.file_name = record.file_name AND header.line_no = 1
    WHERE record.line_no > 1
), typed AS (
    SELECT *,
           if(regexp_full_match(texts[5], '[+-]?\d+'), TRY_CAST(texts[5] AS INTEGER), NULL) AS lanes,
           list_transform(texts[6:], lambda c: if(
               regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(c AS DOUBLE)), TRY_CAST(c AS DOUBLE), NULL)) AS numbers
    FROM named
)
SELECT file_name, line,
       is_complete AND (texts[5] IS NULL) = (lanes IS NULL)
           AND list_count(texts[6:]) = list_count(numbers) AS is_sound,
       if(strftime(TRY_CAST(texts[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = texts[1]
          AND texts[1] >= '0001', timezone('UTC', TRY_CAST(texts[1] AS TIMESTAMP)), NULL) AS reading_ts,
       texts[2] AS weather_conditions, texts[3] AS traffic_incidents, lanes AS number_of_lanes,
       numbers[1] AS population_density, texts[4] AS congestion_level,
       numbers[2] AS traffic_volume, numbers[3] AS traffic_speed, numbers[4] AS traffic_density,
       numbers[5] AS travel_time, numbers[6] AS delay_reduction, numbers[7] AS emission_levels,
       numbers[8] AS queue_length_reduction
FROM typed

-- uses: csv_records
-- What load_dimensions returns, without the ids.
SELECT 'weather' AS dimension, unnest(['Clear', 'Rain', 'Snow', 'Fog', 'Extreme']) AS label
UNION ALL BY NAME
SELECT 'incident' AS dimension, unnest(['No Incident', 'Minor', 'Major']) AS label
UNION ALL BY NAME
SELECT 'congestion' AS dimension, unnest(['Low', 'Medium', 'High']) AS label
UNION ALL BY NAME
SELECT DISTINCT 'time' AS dimension, reading_ts, hour(timezone('UTC', reading_ts)) AS hour_of_day,
       isodow(timezone('UTC', reading_ts)) - 1 AS day_of_week
FROM csv_records WHERE is_sound
UNION ALL BY NAME
SELECT DISTINCT 'location' AS dimension, number_of_lanes, population_density
FROM csv_records WHERE is_sound

SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
           + row_number() OVER (ORDER BY number_of_lanes NULLS FIRST, population_density NULLS FIRST),
       number_of_lanes, population_density, true
FROM (
    SELECT number_of_lanes, population_density FROM wide_readings
    EXCEPT
    SELECT number_of_lanes, population_density FROM dim_location
)

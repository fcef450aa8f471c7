-- uses: legacy_readings
SELECT * EXCLUDE (location_id) FROM legacy_readings

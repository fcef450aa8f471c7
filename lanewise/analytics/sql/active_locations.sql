-- uses: timed_facts
-- The exact counts that active_locations_approx estimates.
SELECT reading_date, count(*) AS readings, count(DISTINCT location_id) AS day_locations,
       (SELECT count(DISTINCT location_id) FROM timed_facts week
        WHERE week.reading_date BETWEEN today.reading_date - 6 AND today.reading_date) AS week_locations
FROM timed_facts today
GROUP BY reading_date

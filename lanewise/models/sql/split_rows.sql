-- uses: report_rows
-- The report rows, marked as test rows if they lie in the last 14 calendar days.
SELECT *, reading_date > max(reading_date) OVER () - 14 AS is_test
FROM report_rows

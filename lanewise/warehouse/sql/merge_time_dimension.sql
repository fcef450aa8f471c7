-- uses: wide_records
SELECT *, false AS is_new FROM dim_time
UNION ALL
SELECT (SELECT coalesce(max(time_id), 0) FROM dim_time)
           + row_number() OVER (ORDER BY reading_ts NULLS FIRST),
       reading_ts, hour(timezone('UTC', reading_ts))::INTEGER,
       (isodow(timezone('UTC', reading_ts)) - 1)::INTEGER, true
FROM (SELECT reading_ts FROM wide_records EXCEPT SELECT reading_ts FROM dim_time)

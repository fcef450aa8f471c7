-- The wide delivery with its time read. A text is readable if it is how its time is written.
SELECT *,
       if(strftime(TRY_CAST(timestamp_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp_text
          AND timestamp_text >= '0001',
          timezone('UTC', TRY_CAST(timestamp_text AS TIMESTAMP)), NULL) AS reading_ts
FROM wide_readings

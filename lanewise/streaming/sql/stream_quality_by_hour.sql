-- uses: checked_messages
WITH delays AS (
    SELECT *, if(route = 'valid', (epoch_us(arrived_ts) - epoch_us(reading_ts)) / 1e6, NULL) AS delay
    FROM checked_messages
)
SELECT topic_partition, to_timestamp(floor(epoch(arrived_ts) / 3600) * 3600) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (route = 'valid') AS valid_count,
       count(*) FILTER (route = 'rejected') AS rejected_count,
       count(*) FILTER (route = 'malformed') AS malformed_count,
       count(*) FILTER (delay > 600) AS late_count, max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL

-- uses: checked_messages
SELECT message_id, location_id, arrived_ts, route, reason, payload
FROM checked_messages
WHERE route <> 'valid'

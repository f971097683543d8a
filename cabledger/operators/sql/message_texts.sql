-- Each message's value as text; null where it is not UTF-8.
SELECT partition_id, msg_offset, broker_time, try(decode(value)) AS text
FROM ride_messages

-- uses: timely_messages
SELECT request.partition_id, request.msg_offset, request.ride_id, request.event_time AS requested_at,
       coalesce(closing.status, 'timed_out') AS outcome,
       date_diff('second', request.event_time, closing.event_time) AS seconds_to_close
FROM timely_messages AS request
LEFT JOIN timely_messages AS closing
       ON closing.ride_id = request.ride_id AND closing.status IN ('completed', 'cancelled')
      AND closing.event_time BETWEEN request.event_time AND request.event_time + INTERVAL 2 HOURS
WHERE request.status = 'requested' AND request.ride_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY request.partition_id, request.msg_offset ORDER BY closing.event_time, closing.status DESC
) = 1

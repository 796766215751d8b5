-- Messages whose ride was booked more than three minutes before the message time.
SELECT topic, "partition", "offset", ride_id, booking_timestamp, "timestamp",
    CAST(floor((epoch_us(CAST("timestamp" AS TIMESTAMP)) - epoch_us(booking_timestamp)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM {parsed_ride_messages}
WHERE booking_timestamp IS NOT NULL AND booking_timestamp < CAST("timestamp" AS TIMESTAMP) - INTERVAL 3 MINUTES

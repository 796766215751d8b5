-- Staged booking times as ISO text with six fraction digits, the fraction dropped when zero.
SELECT ride_id, booking_timestamp,
    CASE WHEN microsecond(booking_timestamp) % 1000000 = 0 THEN strftime(booking_timestamp, '%Y-%m-%dT%H:%M:%S')
         ELSE strftime(booking_timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS booking_text
FROM {staged_rides}

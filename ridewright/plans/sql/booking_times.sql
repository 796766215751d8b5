-- Historical booking text beside the UTC timestamp it names, null when it names none.
SELECT ride_id, booking_timestamp AS booking_text,
    CASE WHEN regexp_matches(booking_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
        THEN TRY_CAST(replace(replace(booking_timestamp, 'Z', ''), ' ', 'T') AS TIMESTAMP) END AS booking_timestamp
FROM ride_history

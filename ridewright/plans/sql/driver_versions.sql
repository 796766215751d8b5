-- Each driver's versions by booking time; only a change of name, rating, phone or licence opens one.
SELECT driver_id, driver_name, driver_rating, driver_phone, driver_license, booking_timestamp AS __START_AT,
    lead(booking_timestamp) OVER (PARTITION BY driver_id ORDER BY booking_timestamp) AS __END_AT
FROM (
    SELECT *, row_number() OVER timeline = 1
        OR driver_name IS DISTINCT FROM lag(driver_name) OVER timeline
        OR driver_rating IS DISTINCT FROM lag(driver_rating) OVER timeline
        OR driver_phone IS DISTINCT FROM lag(driver_phone) OVER timeline
        OR driver_license IS DISTINCT FROM lag(driver_license) OVER timeline AS opens
    FROM (
        SELECT driver_id, driver_name, driver_rating, driver_phone, driver_license, booking_timestamp
        FROM {staged_rides}
        WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY driver_id, booking_timestamp
            ORDER BY driver_name ASC NULLS LAST, driver_rating ASC NULLS LAST,
                driver_phone ASC NULLS LAST, driver_license ASC NULLS LAST) = 1
    )
    WINDOW timeline AS (PARTITION BY driver_id ORDER BY booking_timestamp)
)
WHERE opens

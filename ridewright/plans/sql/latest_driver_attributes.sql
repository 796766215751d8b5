-- Latest-wins driver rows sequenced by booking time.
SELECT driver_id, driver_name, driver_rating, driver_phone, driver_license, booking_timestamp AS sequence
FROM {staged_rides}
WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id
    ORDER BY booking_timestamp DESC, driver_name ASC NULLS LAST, driver_rating ASC NULLS LAST,
        driver_phone ASC NULLS LAST, driver_license ASC NULLS LAST) = 1

-- One row per non-null driver_id: the values of its first wide-table row.
SELECT driver_id, driver_name, driver_rating, driver_phone, driver_license
FROM {enriched_rides}
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id
    ORDER BY booking_timestamp ASC NULLS LAST, driver_name ASC NULLS LAST, driver_rating ASC NULLS LAST, driver_phone ASC NULLS LAST, driver_license ASC NULLS LAST) = 1

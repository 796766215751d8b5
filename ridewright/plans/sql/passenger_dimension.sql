-- One row per non-null passenger_id: the values of its first wide-table row.
SELECT passenger_id, passenger_name, passenger_email, passenger_phone
FROM {enriched_rides}
WHERE passenger_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id
    ORDER BY booking_timestamp ASC NULLS LAST, passenger_name ASC NULLS LAST, passenger_email ASC NULLS LAST, passenger_phone ASC NULLS LAST) = 1

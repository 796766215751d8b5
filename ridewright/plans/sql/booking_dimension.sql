-- One row per non-null ride_id: the values of its first wide-table row.
SELECT ride_id, confirmation_number, dropoff_location_id, ride_status_id, dropoff_city_id, cancellation_reason_id, dropoff_address, dropoff_latitude, dropoff_longitude, booking_timestamp, dropoff_timestamp, pickup_address, pickup_latitude, pickup_longitude, pickup_location_id
FROM {enriched_rides}
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id
    ORDER BY booking_timestamp ASC NULLS LAST, confirmation_number ASC NULLS LAST, dropoff_location_id ASC NULLS LAST, ride_status_id ASC NULLS LAST, dropoff_city_id ASC NULLS LAST, cancellation_reason_id ASC NULLS LAST, dropoff_address ASC NULLS LAST, dropoff_latitude ASC NULLS LAST, dropoff_longitude ASC NULLS LAST, dropoff_timestamp ASC NULLS LAST, pickup_address ASC NULLS LAST, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST, pickup_location_id ASC NULLS LAST) = 1

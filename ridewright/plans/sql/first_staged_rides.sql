-- One staged row per ride id (nulls as one value): earliest booking, then the other columns.
SELECT * FROM {staged_rides}
QUALIFY row_number() OVER (PARTITION BY ride_id
    ORDER BY booking_timestamp ASC NULLS LAST, confirmation_number ASC NULLS LAST, passenger_id ASC NULLS LAST, driver_id ASC NULLS LAST, vehicle_id ASC NULLS LAST, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST, vehicle_type_id ASC NULLS LAST, vehicle_make_id ASC NULLS LAST, payment_method_id ASC NULLS LAST, ride_status_id ASC NULLS LAST, pickup_city_id ASC NULLS LAST, dropoff_city_id ASC NULLS LAST, cancellation_reason_id ASC NULLS LAST, passenger_name ASC NULLS LAST, passenger_email ASC NULLS LAST, passenger_phone ASC NULLS LAST, driver_name ASC NULLS LAST, driver_rating ASC NULLS LAST, driver_phone ASC NULLS LAST, driver_license ASC NULLS LAST, vehicle_model ASC NULLS LAST, vehicle_color ASC NULLS LAST, license_plate ASC NULLS LAST, pickup_address ASC NULLS LAST, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST, dropoff_address ASC NULLS LAST, dropoff_latitude ASC NULLS LAST, dropoff_longitude ASC NULLS LAST, distance_miles ASC NULLS LAST, duration_minutes ASC NULLS LAST, pickup_timestamp ASC NULLS LAST, dropoff_timestamp ASC NULLS LAST, base_fare ASC NULLS LAST, distance_fare ASC NULLS LAST, time_fare ASC NULLS LAST, surge_multiplier ASC NULLS LAST, subtotal ASC NULLS LAST, tip_amount ASC NULLS LAST, total_fare ASC NULLS LAST, rating ASC NULLS LAST) = 1

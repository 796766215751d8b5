-- One fact row per six-key combination (nulls equal), measures of its first wide-table row.
SELECT ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id,
    distance_miles, duration_minutes, base_fare, distance_fare, time_fare, surge_multiplier,
    total_fare, tip_amount, rating, base_rate, per_mile, per_minute
FROM {enriched_rides}
WHERE NOT (ride_id IS NULL AND pickup_city_id IS NULL AND payment_method_id IS NULL
    AND driver_id IS NULL AND passenger_id IS NULL AND vehicle_id IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id
    ORDER BY booking_timestamp ASC NULLS LAST, distance_miles ASC NULLS LAST, duration_minutes ASC NULLS LAST,
        base_fare ASC NULLS LAST, distance_fare ASC NULLS LAST, time_fare ASC NULLS LAST,
        surge_multiplier ASC NULLS LAST, total_fare ASC NULLS LAST, tip_amount ASC NULLS LAST,
        rating ASC NULLS LAST, base_rate ASC NULLS LAST, per_mile ASC NULLS LAST, per_minute ASC NULLS LAST) = 1

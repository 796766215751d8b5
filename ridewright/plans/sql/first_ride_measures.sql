-- One row per ride id (nulls as one group) holding its first row's twelve measures.
SELECT distance_miles, duration_minutes, base_fare, distance_fare, time_fare, surge_multiplier, total_fare, tip_amount, rating, base_rate, per_mile, per_minute
FROM {enriched_rides}
QUALIFY row_number() OVER (PARTITION BY ride_id
    ORDER BY booking_timestamp ASC NULLS LAST, distance_miles ASC NULLS LAST, duration_minutes ASC NULLS LAST, base_fare ASC NULLS LAST, distance_fare ASC NULLS LAST, time_fare ASC NULLS LAST, surge_multiplier ASC NULLS LAST, total_fare ASC NULLS LAST, tip_amount ASC NULLS LAST, rating ASC NULLS LAST, base_rate ASC NULLS LAST, per_mile ASC NULLS LAST, per_minute ASC NULLS LAST) = 1

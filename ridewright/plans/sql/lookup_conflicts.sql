-- Lookup ids holding more than one distinct row.
SELECT * FROM (
    SELECT 'city_map' AS lookup_name, city_id AS id, count(DISTINCT (city_id, city, state, region, updated_at)) AS distinct_rows, count(*) AS total_rows FROM city_map GROUP BY 2
    UNION ALL SELECT 'vehicle_type_map', vehicle_type_id, count(DISTINCT (vehicle_type_id, vehicle_type, description, base_rate, per_mile, per_minute)), count(*) FROM vehicle_type_map GROUP BY 2
    UNION ALL SELECT 'vehicle_make_map', vehicle_make_id, count(DISTINCT (vehicle_make_id, vehicle_make)), count(*) FROM vehicle_make_map GROUP BY 2
    UNION ALL SELECT 'payment_method_map', payment_method_id, count(DISTINCT (payment_method_id, payment_method, is_card, requires_auth)), count(*) FROM payment_method_map GROUP BY 2
    UNION ALL SELECT 'ride_status_map', ride_status_id, count(DISTINCT (ride_status_id, ride_status, is_completed)), count(*) FROM ride_status_map GROUP BY 2
    UNION ALL SELECT 'cancel_reason_map', cancellation_reason_id, count(DISTINCT (cancellation_reason_id, cancellation_reason)), count(*) FROM cancel_reason_map GROUP BY 2
) WHERE distinct_rows > 1

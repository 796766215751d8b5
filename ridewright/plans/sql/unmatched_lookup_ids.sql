-- Per lookup, ride id values no lookup row carries, with the rides holding them.
SELECT * FROM (
    SELECT 'vehicle_make_map' AS lookup_name, vehicle_make_id AS id, count(*) AS rides FROM {staged_rides} WHERE vehicle_make_id IS NOT NULL AND vehicle_make_id NOT IN (SELECT vehicle_make_id FROM vehicle_make_map WHERE vehicle_make_id IS NOT NULL) GROUP BY 2
    UNION ALL SELECT 'vehicle_type_map', vehicle_type_id, count(*) FROM {staged_rides} WHERE vehicle_type_id IS NOT NULL AND vehicle_type_id NOT IN (SELECT vehicle_type_id FROM vehicle_type_map WHERE vehicle_type_id IS NOT NULL) GROUP BY 2
    UNION ALL SELECT 'ride_status_map', ride_status_id, count(*) FROM {staged_rides} WHERE ride_status_id IS NOT NULL AND ride_status_id NOT IN (SELECT ride_status_id FROM ride_status_map WHERE ride_status_id IS NOT NULL) GROUP BY 2
    UNION ALL SELECT 'payment_method_map', payment_method_id, count(*) FROM {staged_rides} WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_method_map WHERE payment_method_id IS NOT NULL) GROUP BY 2
    UNION ALL SELECT 'city_map', pickup_city_id, count(*) FROM {staged_rides} WHERE pickup_city_id IS NOT NULL AND pickup_city_id NOT IN (SELECT city_id FROM city_map WHERE city_id IS NOT NULL) GROUP BY 2
    UNION ALL SELECT 'cancel_reason_map', cancellation_reason_id, count(*) FROM {staged_rides} WHERE cancellation_reason_id IS NOT NULL AND cancellation_reason_id NOT IN (SELECT cancellation_reason_id FROM cancel_reason_map WHERE cancellation_reason_id IS NOT NULL) GROUP BY 2
)

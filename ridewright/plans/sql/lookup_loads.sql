-- A first load of each lookup snapshot into an empty raw table.
SELECT 'city_map' AS table_name, count(*) AS rows_loaded, count(*) AS rows_total FROM city_map
UNION ALL SELECT 'vehicle_type_map', count(*), count(*) FROM vehicle_type_map
UNION ALL SELECT 'vehicle_make_map', count(*), count(*) FROM vehicle_make_map
UNION ALL SELECT 'payment_method_map', count(*), count(*) FROM payment_method_map
UNION ALL SELECT 'ride_status_map', count(*), count(*) FROM ride_status_map
UNION ALL SELECT 'cancel_reason_map', count(*), count(*) FROM cancel_reason_map

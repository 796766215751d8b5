-- Rows of every table that a refresh stores.
SELECT 'rides_raw' AS table_name, count(*) AS rows FROM {raw_messages}
UNION ALL SELECT 'stg_rides', count(*) FROM {staged_rides}
UNION ALL SELECT 'silver_obt', count(*) FROM {enriched_rides}
UNION ALL SELECT 'dim_passenger', count(*) FROM {passenger_dimension}
UNION ALL SELECT 'dim_driver', count(*) FROM {driver_dimension}
UNION ALL SELECT 'dim_vehicle', count(*) FROM {vehicle_dimension}
UNION ALL SELECT 'dim_payment', count(*) FROM {payment_dimension}
UNION ALL SELECT 'dim_booking', count(*) FROM {booking_dimension}
UNION ALL SELECT 'dim_location', count(*) FROM {location_history}
UNION ALL SELECT 'fact', count(*) FROM {ride_fact}

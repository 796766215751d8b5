-- Each fact row's ride id and base fare with its pickup city's current region.
SELECT f.ride_id, f.base_fare, l.region
FROM {ride_fact} f
LEFT JOIN (SELECT * FROM {location_history} WHERE __END_AT IS NULL) l ON f.pickup_city_id = l.pickup_city_id

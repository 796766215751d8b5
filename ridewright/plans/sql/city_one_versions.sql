-- Every version of pickup city 1.
SELECT * FROM {location_history} WHERE pickup_city_id = 1

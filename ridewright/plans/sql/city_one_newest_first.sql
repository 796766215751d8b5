-- Pickup city 1's versions ranked from the newest.
SELECT *, CAST(row_number() OVER (ORDER BY city_updated_at DESC) AS INTEGER) AS version_rank
FROM {location_history} WHERE pickup_city_id = 1

-- Pickup city 1's versions numbered from the oldest.
SELECT *, CAST(row_number() OVER (ORDER BY __START_AT) AS INTEGER) AS version_number
FROM {location_history} WHERE pickup_city_id = 1

-- The open version of each pickup city.
SELECT * FROM {location_history} WHERE __END_AT IS NULL

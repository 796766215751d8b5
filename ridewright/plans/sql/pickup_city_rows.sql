-- Each staged ride's pickup city id with every city row of that id (null labels when none).
SELECT r.pickup_city_id, c.city AS pickup_city, c.updated_at AS city_updated_at, c.region, c.state
FROM {staged_rides} r
LEFT JOIN {typed_city_map} c ON r.pickup_city_id = c.city_id

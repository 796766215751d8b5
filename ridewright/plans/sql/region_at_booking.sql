-- Each staged ride with a ride id and the region of its city version valid at booking time.
SELECT r.ride_id, r.pickup_city_id, r.booking_timestamp, l.region, l.city_updated_at
FROM (SELECT * FROM {staged_rides} WHERE ride_id IS NOT NULL) r
LEFT JOIN {location_history} l
    ON r.pickup_city_id = l.pickup_city_id AND l.__START_AT <= r.booking_timestamp
    AND (l.__END_AT IS NULL OR r.booking_timestamp < l.__END_AT)

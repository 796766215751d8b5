-- Rides, exact fare and tip totals per (current pickup region, booking month).
SELECT l.region, CAST(date_trunc('month', b.booking_timestamp) AS DATE) AS booking_month,
    count(*) AS rides,
    sum(CAST(round(f.total_fare * 100) AS BIGINT)) / 100.0 AS fare_total,
    sum(CAST(round(f.tip_amount * 100) AS BIGINT)) / 100.0 AS tip_total
FROM {ride_fact} f
LEFT JOIN {booking_dimension} b ON f.ride_id = b.ride_id
LEFT JOIN (SELECT * FROM {location_history} WHERE __END_AT IS NULL) l ON f.pickup_city_id = l.pickup_city_id
GROUP BY ALL

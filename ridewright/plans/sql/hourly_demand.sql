-- Rides, cancellations and mean surge per pickup city and hour of booking, each ride counted once.
SELECT pickup_city_id, date_trunc('hour', booking_timestamp) AS hour_start, count(*) AS rides,
    count(*) FILTER (ride_status_id = 2) AS cancelled, avg(surge_multiplier) AS surge_avg
FROM {first_staged_rides}
WHERE ride_id IS NOT NULL AND booking_timestamp IS NOT NULL
GROUP BY ALL

-- Pairs of rides of one driver that share any time, the one with the earlier pickup first.
WITH rides AS (
    SELECT driver_id, ride_id,
        CASE WHEN regexp_matches(pickup_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
            THEN TRY_CAST(replace(replace(pickup_timestamp, 'Z', ''), ' ', 'T') AS TIMESTAMP) END AS pickup,
        CASE WHEN regexp_matches(dropoff_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
            THEN TRY_CAST(replace(replace(dropoff_timestamp, 'Z', ''), ' ', 'T') AS TIMESTAMP) END AS dropoff
    FROM {first_staged_rides}
    WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL
)
SELECT a.driver_id, a.ride_id AS first_ride_id, b.ride_id AS second_ride_id, b.pickup AS overlap_start,
    least(a.dropoff, b.dropoff) AS overlap_end
FROM rides a
JOIN rides b ON a.driver_id = b.driver_id AND b.pickup < a.dropoff AND (a.pickup, a.ride_id) < (b.pickup, b.ride_id)
WHERE a.dropoff > a.pickup AND b.dropoff > b.pickup

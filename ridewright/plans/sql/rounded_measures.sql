-- Money, distance, surge and rating to two places, coordinates to six (half-even on the binary value).
SELECT ride_id,
    CAST(printf('%.2f', distance_miles) AS DOUBLE) AS distance_miles,
    CAST(printf('%.2f', surge_multiplier) AS DOUBLE) AS surge_multiplier,
    CAST(printf('%.2f', driver_rating) AS DOUBLE) AS driver_rating,
    CAST(printf('%.2f', base_fare) AS DOUBLE) AS base_fare,
    CAST(printf('%.2f', distance_fare) AS DOUBLE) AS distance_fare,
    CAST(printf('%.2f', time_fare) AS DOUBLE) AS time_fare,
    CAST(printf('%.2f', subtotal) AS DOUBLE) AS subtotal,
    CAST(printf('%.2f', tip_amount) AS DOUBLE) AS tip_amount,
    CAST(printf('%.2f', total_fare) AS DOUBLE) AS total_fare,
    CAST(printf('%.6f', pickup_latitude) AS DOUBLE) AS pickup_latitude,
    CAST(printf('%.6f', pickup_longitude) AS DOUBLE) AS pickup_longitude,
    CAST(printf('%.6f', dropoff_latitude) AS DOUBLE) AS dropoff_latitude,
    CAST(printf('%.6f', dropoff_longitude) AS DOUBLE) AS dropoff_longitude
FROM ride_history

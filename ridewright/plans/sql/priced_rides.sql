-- Fares recomputed with the fixed rates, rounding half-even on the exact binary value.
SELECT ride_id, distance_fare, time_fare, subtotal,
    CAST(printf('%.2f', subtotal + tip_amount) AS DOUBLE) AS total_fare
FROM (
    SELECT *, CAST(printf('%.2f', (distance_fare + time_fare + 2.5) * surge_multiplier) AS DOUBLE) AS subtotal
    FROM (
        SELECT ride_id, surge_multiplier, tip_amount,
            CAST(printf('%.2f', distance_miles * 1.75) AS DOUBLE) AS distance_fare,
            CAST(printf('%.2f', duration_minutes * 0.35) AS DOUBLE) AS time_fare
        FROM ride_history
    )
)

-- Stored fares that differ from their recomputation.
SELECT h.ride_id, u.fare_column, u.stored, u.expected
FROM (SELECT row_number() OVER () AS rn, * FROM ride_history) h
JOIN (SELECT row_number() OVER () AS rn, * FROM {priced_rides}) p USING (rn),
LATERAL (VALUES ('distance_fare', h.distance_fare, p.distance_fare), ('time_fare', h.time_fare, p.time_fare),
    ('subtotal', h.subtotal, p.subtotal), ('total_fare', h.total_fare, p.total_fare)) u(fare_column, stored, expected)
WHERE u.expected IS NOT NULL AND (u.stored IS NULL OR u.stored <> u.expected)

-- Per passenger: fact rows, distinct drivers and exact fare total.
SELECT passenger_id, count(*) AS rides, count(DISTINCT driver_id) AS drivers,
    sum(CAST(round(total_fare * 100) AS BIGINT)) / 100.0 AS fare_total
FROM {ride_fact} WHERE passenger_id IS NOT NULL GROUP BY passenger_id

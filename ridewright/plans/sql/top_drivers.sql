-- The ten drivers with the highest exact fare totals.
SELECT CAST(row_number() OVER (ORDER BY t.fare_total DESC NULLS LAST, t.driver_id) AS INTEGER) AS rank,
    t.driver_id, d.driver_name, t.rides, t.fare_total
FROM (
    SELECT driver_id, count(*) AS rides, sum(CAST(round(total_fare * 100) AS BIGINT)) / 100.0 AS fare_total
    FROM {ride_fact} WHERE driver_id IS NOT NULL GROUP BY driver_id
) t
LEFT JOIN {driver_dimension} d ON t.driver_id = d.driver_id
QUALIFY rank <= 10

-- Per ride id: staged rows and the wide-table rows plain joins make of them.
SELECT ride_id, count(*) AS staged_rows, CAST(sum(f) AS BIGINT) AS obt_rows FROM (
    SELECT r.ride_id,
        greatest(coalesce(mk.n, 0), 1) * greatest(coalesce(ty.n, 0), 1) * greatest(coalesce(st.n, 0), 1)
        * greatest(coalesce(pm.n, 0), 1) * greatest(coalesce(c.n, 0), 1) * greatest(coalesce(cr.n, 0), 1) AS f
    FROM {staged_rides} r
    LEFT JOIN (SELECT vehicle_make_id AS k, count(*) AS n FROM vehicle_make_map GROUP BY 1) mk ON r.vehicle_make_id = mk.k
    LEFT JOIN (SELECT vehicle_type_id AS k, count(*) AS n FROM vehicle_type_map GROUP BY 1) ty ON r.vehicle_type_id = ty.k
    LEFT JOIN (SELECT ride_status_id AS k, count(*) AS n FROM ride_status_map GROUP BY 1) st ON r.ride_status_id = st.k
    LEFT JOIN (SELECT payment_method_id AS k, count(*) AS n FROM payment_method_map GROUP BY 1) pm ON r.payment_method_id = pm.k
    LEFT JOIN (SELECT city_id AS k, count(*) AS n FROM city_map GROUP BY 1) c ON r.pickup_city_id = c.k
    LEFT JOIN (SELECT cancellation_reason_id AS k, count(*) AS n FROM cancel_reason_map GROUP BY 1) cr ON r.cancellation_reason_id = cr.k
    WHERE r.ride_id IS NOT NULL
) GROUP BY ride_id

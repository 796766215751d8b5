-- The wide table's labels mapped back to ids through the reduced lookups (nulls equal nulls).
SELECT o.ride_id, mk.id AS vehicle_make_id, ty.id AS vehicle_type_id, pm.id AS payment_method_id,
    st.id AS ride_status_id, c.id AS pickup_city_id, cr.id AS cancellation_reason_id
FROM {enriched_rides} o
LEFT JOIN (SELECT vehicle_make AS l, min(vehicle_make_id) AS id FROM vehicle_make_map GROUP BY 1) mk ON o.vehicle_make IS NOT DISTINCT FROM mk.l
LEFT JOIN (SELECT vehicle_type AS l, min(vehicle_type_id) AS id FROM vehicle_type_map GROUP BY 1) ty ON o.vehicle_type IS NOT DISTINCT FROM ty.l
LEFT JOIN (SELECT payment_method AS l, min(payment_method_id) AS id FROM payment_method_map GROUP BY 1) pm ON o.payment_method IS NOT DISTINCT FROM pm.l
LEFT JOIN (SELECT ride_status AS l, min(ride_status_id) AS id FROM ride_status_map GROUP BY 1) st ON o.ride_status IS NOT DISTINCT FROM st.l
LEFT JOIN (SELECT city AS l, min(city_id) AS id FROM {latest_city_versions} GROUP BY 1) c ON o.pickup_city IS NOT DISTINCT FROM c.l
LEFT JOIN (SELECT cancellation_reason AS l, min(cancellation_reason_id) AS id FROM cancel_reason_map GROUP BY 1) cr ON o.cancellation_reason IS NOT DISTINCT FROM cr.l

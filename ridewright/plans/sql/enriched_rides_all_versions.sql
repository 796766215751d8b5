-- The wide ride table over every loaded lookup row, as plain left joins give it.
SELECT r.*,
    mk.vehicle_make, ty.vehicle_type, ty.description, ty.base_rate, ty.per_mile, ty.per_minute,
    st.ride_status, pm.payment_method, pm.is_card, pm.requires_auth,
    c.city AS pickup_city, c.state, c.region, c.updated_at AS city_updated_at,
    cr.cancellation_reason
FROM {staged_rides} r
LEFT JOIN (SELECT * FROM vehicle_make_map) mk ON r.vehicle_make_id = mk.vehicle_make_id
LEFT JOIN (SELECT * FROM vehicle_type_map) ty ON r.vehicle_type_id = ty.vehicle_type_id
LEFT JOIN (SELECT * FROM ride_status_map) st ON r.ride_status_id = st.ride_status_id
LEFT JOIN (SELECT * FROM payment_method_map) pm ON r.payment_method_id = pm.payment_method_id
LEFT JOIN (SELECT * FROM {typed_city_map}) c ON r.pickup_city_id = c.city_id
LEFT JOIN (SELECT * FROM cancel_reason_map) cr ON r.cancellation_reason_id = cr.cancellation_reason_id

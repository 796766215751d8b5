-- Ride columns after left joins to every vehicle type and make row.
SELECT r.* FROM {staged_rides} r
LEFT JOIN vehicle_type_map t ON r.vehicle_type_id = t.vehicle_type_id
LEFT JOIN vehicle_make_map m ON r.vehicle_make_id = m.vehicle_make_id

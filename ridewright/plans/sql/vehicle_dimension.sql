-- One row per non-null vehicle_id: the values of its first wide-table row.
SELECT vehicle_id, vehicle_make_id, vehicle_type_id, vehicle_model, vehicle_color, license_plate, vehicle_make, vehicle_type
FROM {enriched_rides}
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id
    ORDER BY booking_timestamp ASC NULLS LAST, vehicle_make_id ASC NULLS LAST, vehicle_type_id ASC NULLS LAST, vehicle_model ASC NULLS LAST, vehicle_color ASC NULLS LAST, license_plate ASC NULLS LAST, vehicle_make ASC NULLS LAST, vehicle_type ASC NULLS LAST) = 1

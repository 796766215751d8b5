-- Each message parsed to the 43 ride columns beside its topic position; parse_ok tells
-- whether the value is one JSON object.
SELECT
    topic, "partition", "offset", "timestamp",
    json_extract_string(v, '$."ride_id"') AS ride_id,
    json_extract_string(v, '$."confirmation_number"') AS confirmation_number,
    json_extract_string(v, '$."passenger_id"') AS passenger_id,
    json_extract_string(v, '$."driver_id"') AS driver_id,
    json_extract_string(v, '$."vehicle_id"') AS vehicle_id,
    json_extract_string(v, '$."pickup_location_id"') AS pickup_location_id,
    json_extract_string(v, '$."dropoff_location_id"') AS dropoff_location_id,
    CASE WHEN json_type(v, '$."vehicle_type_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."vehicle_type_id"') AS BIGINT) END AS vehicle_type_id,
    CASE WHEN json_type(v, '$."vehicle_make_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."vehicle_make_id"') AS BIGINT) END AS vehicle_make_id,
    CASE WHEN json_type(v, '$."payment_method_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."payment_method_id"') AS BIGINT) END AS payment_method_id,
    CASE WHEN json_type(v, '$."ride_status_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."ride_status_id"') AS BIGINT) END AS ride_status_id,
    CASE WHEN json_type(v, '$."pickup_city_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."pickup_city_id"') AS BIGINT) END AS pickup_city_id,
    CASE WHEN json_type(v, '$."dropoff_city_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."dropoff_city_id"') AS BIGINT) END AS dropoff_city_id,
    CASE WHEN json_type(v, '$."cancellation_reason_id"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."cancellation_reason_id"') AS BIGINT) END AS cancellation_reason_id,
    json_extract_string(v, '$."passenger_name"') AS passenger_name,
    json_extract_string(v, '$."passenger_email"') AS passenger_email,
    json_extract_string(v, '$."passenger_phone"') AS passenger_phone,
    json_extract_string(v, '$."driver_name"') AS driver_name,
    CASE WHEN json_type(v, '$."driver_rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."driver_rating"') AS DOUBLE) END AS driver_rating,
    json_extract_string(v, '$."driver_phone"') AS driver_phone,
    json_extract_string(v, '$."driver_license"') AS driver_license,
    json_extract_string(v, '$."vehicle_model"') AS vehicle_model,
    json_extract_string(v, '$."vehicle_color"') AS vehicle_color,
    json_extract_string(v, '$."license_plate"') AS license_plate,
    json_extract_string(v, '$."pickup_address"') AS pickup_address,
    CASE WHEN json_type(v, '$."pickup_latitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."pickup_latitude"') AS DOUBLE) END AS pickup_latitude,
    CASE WHEN json_type(v, '$."pickup_longitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."pickup_longitude"') AS DOUBLE) END AS pickup_longitude,
    json_extract_string(v, '$."dropoff_address"') AS dropoff_address,
    CASE WHEN json_type(v, '$."dropoff_latitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."dropoff_latitude"') AS DOUBLE) END AS dropoff_latitude,
    CASE WHEN json_type(v, '$."dropoff_longitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."dropoff_longitude"') AS DOUBLE) END AS dropoff_longitude,
    CASE WHEN json_type(v, '$."distance_miles"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."distance_miles"') AS DOUBLE) END AS distance_miles,
    CASE WHEN json_type(v, '$."duration_minutes"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$."duration_minutes"') AS BIGINT) END AS duration_minutes,
    CASE WHEN regexp_matches(json_extract_string(v, '$."booking_timestamp"'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$') THEN TRY_CAST(replace(replace(json_extract_string(v, '$."booking_timestamp"'), 'Z', ''), ' ', 'T') AS TIMESTAMP) END AS booking_timestamp,
    json_extract_string(v, '$."pickup_timestamp"') AS pickup_timestamp,
    json_extract_string(v, '$."dropoff_timestamp"') AS dropoff_timestamp,
    CASE WHEN json_type(v, '$."base_fare"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."base_fare"') AS DOUBLE) END AS base_fare,
    CASE WHEN json_type(v, '$."distance_fare"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."distance_fare"') AS DOUBLE) END AS distance_fare,
    CASE WHEN json_type(v, '$."time_fare"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."time_fare"') AS DOUBLE) END AS time_fare,
    CASE WHEN json_type(v, '$."surge_multiplier"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."surge_multiplier"') AS DOUBLE) END AS surge_multiplier,
    CASE WHEN json_type(v, '$."subtotal"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."subtotal"') AS DOUBLE) END AS subtotal,
    CASE WHEN json_type(v, '$."tip_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."tip_amount"') AS DOUBLE) END AS tip_amount,
    CASE WHEN json_type(v, '$."total_fare"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."total_fare"') AS DOUBLE) END AS total_fare,
    CASE WHEN json_type(v, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$."rating"') AS DOUBLE) END AS rating,
    v IS NOT NULL AS parse_ok
FROM (
    SELECT topic, "partition", "offset", "timestamp",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM ride_messages
)

-- Each vehicle type's rate versions in the order of lookup loads; only a changed rate opens one.
SELECT vehicle_type_id, CAST(row_number() OVER (PARTITION BY vehicle_type_id ORDER BY loaded_at) AS INT) AS version,
    vehicle_type, base_rate, per_mile, per_minute, loaded_at AS __START_AT,
    lead(loaded_at) OVER (PARTITION BY vehicle_type_id ORDER BY loaded_at) AS __END_AT
FROM (
    SELECT *, row_number() OVER timeline = 1
        OR base_rate IS DISTINCT FROM lag(base_rate) OVER timeline
        OR per_mile IS DISTINCT FROM lag(per_mile) OVER timeline
        OR per_minute IS DISTINCT FROM lag(per_minute) OVER timeline AS opens
    FROM (
        SELECT * FROM vehicle_type_loads
        WHERE vehicle_type_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_type_id, loaded_at
            ORDER BY base_rate ASC NULLS LAST, per_mile ASC NULLS LAST, per_minute ASC NULLS LAST, vehicle_type ASC NULLS LAST) = 1
    )
    WINDOW timeline AS (PARTITION BY vehicle_type_id ORDER BY loaded_at)
)
WHERE opens

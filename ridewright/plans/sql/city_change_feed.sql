-- One row per distinct (pickup city id, update time) seen by rides, nulls as values.
SELECT * FROM {pickup_city_rows}
QUALIFY row_number() OVER (PARTITION BY pickup_city_id, city_updated_at
    ORDER BY pickup_city ASC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST) = 1

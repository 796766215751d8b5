-- One row per pickup city id: its newest version, ties to the labels ascending.
SELECT * FROM {pickup_city_rows}
QUALIFY row_number() OVER (PARTITION BY pickup_city_id
    ORDER BY city_updated_at DESC NULLS LAST, pickup_city ASC NULLS LAST, region ASC NULLS LAST,
        state ASC NULLS LAST) = 1

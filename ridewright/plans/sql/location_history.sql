-- Type-2 city versions seen by rides, with half-open validity bounds.
SELECT pickup_city_id, pickup_city, city_updated_at, region, state,
    city_updated_at AS __START_AT,
    lead(city_updated_at) OVER (PARTITION BY pickup_city_id ORDER BY city_updated_at) AS __END_AT
FROM (
    SELECT * FROM {pickup_city_rows}
    WHERE pickup_city_id IS NOT NULL AND city_updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pickup_city_id, city_updated_at
        ORDER BY pickup_city ASC NULLS LAST, region ASC NULLS LAST, state ASC NULLS LAST) = 1
)

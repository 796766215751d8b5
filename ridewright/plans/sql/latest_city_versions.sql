-- Distinct city rows, keeping per city only those at its greatest update time.
SELECT DISTINCT city_id, city, state, region, updated_at
FROM {typed_city_map}
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY city_id)
    OR max(updated_at) OVER (PARTITION BY city_id) IS NULL

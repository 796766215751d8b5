-- The city lookup with updated_at read as the UTC instant its ISO text and offset name.
SELECT city_id, city, state, region,
    CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM city_map

-- Later deliveries of the same ride message value.
WITH m AS (
    SELECT r.value, r.topic, r."partition", r."offset", r."timestamp"
    FROM ride_messages r JOIN {parsed_ride_messages} p USING (topic, "partition", "offset")
    WHERE p.ride_id IS NOT NULL
)
SELECT topic, "partition", "offset", first_partition, first_offset FROM (
    SELECT *, first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
        row_number() OVER w AS n
    FROM m WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset")
) WHERE n > 1

-- Messages whose value is not one JSON object, with the reason.
SELECT topic, "partition", "offset", "timestamp", decode(value) AS value,
    CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
         WHEN NOT json_valid(decode(value)) THEN 'invalid' ELSE 'not_object' END AS reason
FROM ride_messages
WHERE value IS NULL OR octet_length(value) = 0 OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT'

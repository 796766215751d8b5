-- One row per non-null payment_method_id: the values of its first wide-table row.
SELECT payment_method_id, payment_method, is_card, requires_auth
FROM {enriched_rides}
WHERE payment_method_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_method_id
    ORDER BY booking_timestamp ASC NULLS LAST, payment_method ASC NULLS LAST, is_card ASC NULLS LAST, requires_auth ASC NULLS LAST) = 1

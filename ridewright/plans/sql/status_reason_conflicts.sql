-- Cancelled rides without a reason and completed rides with one.
SELECT ride_id, ride_status_id, cancellation_reason_id, total_fare FROM {staged_rides}
WHERE (ride_status_id = 2 AND cancellation_reason_id = 4) OR (ride_status_id = 1 AND cancellation_reason_id IN (1, 2, 3))

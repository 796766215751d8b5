-- Ride ids present in both flows with their counts in each.
SELECT h.ride_id, h.history_rows, m.message_rows
FROM (SELECT ride_id, count(*) AS history_rows FROM ride_history WHERE ride_id IS NOT NULL GROUP BY 1) h
JOIN (SELECT ride_id, count(*) AS message_rows FROM {parsed_ride_messages} WHERE ride_id IS NOT NULL GROUP BY 1) m
USING (ride_id)

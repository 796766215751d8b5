-- Addresses with each line feed replaced by a comma and a space.
SELECT ride_id, replace(pickup_address, chr(10), ', ') AS pickup_address, replace(dropoff_address, chr(10), ', ') AS dropoff_address
FROM ride_history

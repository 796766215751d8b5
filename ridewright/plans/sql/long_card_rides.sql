-- The wide table restricted to rides of at least ten miles paid by card.
SELECT * FROM {enriched_rides} WHERE distance_miles >= 10 AND is_card = true

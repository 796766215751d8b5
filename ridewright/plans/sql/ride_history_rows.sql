-- The historical rides as loaded: every row and column unchanged.
SELECT * FROM ride_history

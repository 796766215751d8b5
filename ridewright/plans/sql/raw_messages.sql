-- Captured messages with the value decoded as UTF-8 text.
SELECT *, decode(value) AS rides FROM ride_messages

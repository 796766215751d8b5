"""Column functions: ride times, producer rounding and fares, text clean-up, payloads."""

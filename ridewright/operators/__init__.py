"""DataFrame operators: ordered dedup, lookup reduction, spec joins, CDC merges."""

"""Sources and sinks: Parquet datasets, landed JSON, raw tables, the ride topic."""

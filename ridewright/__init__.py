"""ridewright: ride-booking events and historical files as a queryable star schema, on Spark.

Layers: ``functions`` (column expressions), ``operators`` (DataFrame
operators: ordered dedup, lookup reduction, spec joins, CDC merges),
``sources`` (datasets, landing, raw tables, the ride topic), ``plans``
(staging, wide table, star schema, history, reports, checks), ``streaming``
(the incremental refresh) and ``jobs`` (ready-made jobs over a dataset folder).
"""

__version__ = "0.1.0"

"""Reading the ride datasets from a folder of Parquet tables.

Every dataset is one ``<name>.parquet`` under the folder. Readers return lazy
DataFrames, so Catalyst pushes filters and column pruning into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewright.schemas import DATASET_SCHEMAS, LOOKUPS

RIDE_HISTORY = "ride_history"
RIDE_MESSAGES = "ride_messages"
DATASET_MANIFEST = "dataset_manifest"
VEHICLE_TYPE_LOADS = "vehicle_type_loads"
LOOKUP_NAMES = list(LOOKUPS)


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dataset of the folder as a DataFrame, read with its stored schema when it is
    a known ride dataset (no footer reads to infer it), else with the inferred one.
    """
    schema = DATASET_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(dataset_path(folder, name))


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six lookup tables, unreduced, by name."""
    return {name: read_dataset(spark, folder, name) for name in LOOKUP_NAMES}


def schema_of_table(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, column name, lower-case SQL type name) for each column."""
    return [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields, start=1)]

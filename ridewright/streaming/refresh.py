"""The whole incremental refresh, run stage by stage with ``availableNow`` triggers.

raw history (loaded once) and raw messages (ingested from the topic) ->
quarantine (messages that are not one JSON object) and staged rides (both
flows in one query) -> wide table (watermarked, joined to all lookup rows loaded so far)
-> star schema (``foreachBatch`` merges, fact last).

Every stage keeps its own checkpoint under ``<root>/_checkpoints``, so running
the refresh again picks up only what arrived since, and a run interrupted at
any point resumes without loss or repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.schemas import DATASET_SCHEMAS, OBT_SCHEMA, RIDE_SCHEMA
from ridewright.sources.landing import load_once
from ridewright.sources.tables import LOOKUP_NAMES, RIDE_HISTORY, RIDE_MESSAGES, read_dataset, read_lookups
from ridewright.sources.topic import capture_messages, read_captured_topic
from ridewright.plans.checks import quarantined_payloads
from ridewright.streaming.flows import (
    RAW_MESSAGE_SCHEMA,
    append_stream,
    ingest_messages,
    run_to_end,
    staging_stream,
    stream_table,
    wide_table_stream,
)
from ridewright.streaming.star_refresh import StarSchemaRefresh, merge_stream


APPENDED_TABLES = {"rides_raw": RAW_MESSAGE_SCHEMA, "stg_rides": RIDE_SCHEMA, "silver_obt": OBT_SCHEMA}


@dataclass(frozen=True)
class RefreshLayout:
    """Where one refresh keeps its tables and checkpoints."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def load_lookups(spark: SparkSession, source_folder: str, layout: RefreshLayout) -> None:
    """Append the lookups as they are now to their raw tables. Loading unchanged ones again changes no result."""
    for name, snapshot in read_lookups(spark, source_folder).items():
        snapshot.write.mode("append").parquet(layout.path(f"raw_{name}"))


def loaded_lookups(spark: SparkSession, layout: RefreshLayout) -> dict[str, DataFrame]:
    """All lookup rows loaded so far, by lookup."""
    return {name: spark.read.schema(DATASET_SCHEMAS[name]).parquet(layout.path(f"raw_{name}")) for name in LOOKUP_NAMES}


def refresh_star_schema(
    spark: SparkSession,
    source_folder: str,
    root: str,
    max_files_per_trigger: int | None = None,
    topic_stream: DataFrame | None = None,
) -> StarSchemaRefresh:
    """Run every stage once to the end of its input and return the star-schema writer.

    ``topic_stream`` is the live topic (see ``sources.topic.read_topic``); by
    default the captured messages of ``source_folder`` stand in for it. Afterwards
    every table can be read by its name in SQL.
    """
    layout = RefreshLayout(root)
    load_once(read_dataset(spark, source_folder, RIDE_HISTORY), layout.path("raw_ride_history"))
    load_lookups(spark, source_folder, layout)
    if topic_stream is None:
        capture_messages(read_dataset(spark, source_folder, RIDE_MESSAGES), layout.path("topic"))
        topic_stream = read_captured_topic(spark, layout.path("topic"))
    run_to_end(ingest_messages(topic_stream, layout.path("rides_raw"), layout.checkpoint("ingest")))

    # Messages that are not one JSON object also go to their own table, with the reason.
    raw = stream_table(spark, layout.path("rides_raw"), RAW_MESSAGE_SCHEMA, max_files_per_trigger)
    run_to_end(append_stream(quarantined_payloads(raw), layout.path("quarantine"), layout.checkpoint("quarantine")))

    staged = staging_stream(
        spark, layout.path("raw_ride_history"), layout.path("rides_raw"), max_files_per_trigger=max_files_per_trigger
    )
    run_to_end(append_stream(staged, layout.path("stg_rides"), layout.checkpoint("staging")))

    wide = wide_table_stream(
        spark, layout.path("stg_rides"), lambda: loaded_lookups(spark, layout), max_files_per_trigger=max_files_per_trigger
    )
    run_to_end(append_stream(wide, layout.path("silver_obt"), layout.checkpoint("obt")))

    writer = StarSchemaRefresh(spark, layout.path("gold"), lambda: loaded_lookups(spark, layout)["city_map"])
    obt_stream = stream_table(spark, layout.path("silver_obt"), OBT_SCHEMA, max_files_per_trigger)
    run_to_end(merge_stream(obt_stream, writer, layout.checkpoint("gold")))
    for name, schema in APPENDED_TABLES.items():
        spark.read.schema(schema).parquet(layout.path(name)).createOrReplaceTempView(name)
    writer.register_views()
    return writer


def table_sizes(spark: SparkSession, writer: StarSchemaRefresh) -> DataFrame:
    """(table_name, rows) for the raw messages, the staged rides, the wide table and the star schema."""
    written = {name for name, table in writer.tables().items() if table is not None}
    counts = [
        spark.table(name).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        if name in APPENDED_TABLES or name in written
        else spark.createDataFrame([(name, 0)], "table_name string, rows bigint")
        for name in [*APPENDED_TABLES, *writer.targets]
    ]
    return reduce(DataFrame.unionByName, counts)

"""Streaming flows from the raw topic to the wide ride table.

Each flow is an append-only Structured Streaming query with its own
checkpoint, run with ``availableNow`` (drain what is there, then stop) or a
processing-time trigger. Restarting a query from its checkpoint resumes
exactly where the last committed micro-batch ended.

    topic ──ingest──> raw messages ─┐
                                    ├─staging (one query, UNION ALL)─> staged rides ─enrich─> wide table
    history file ──load once──> raw history ─┘
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ridewright.plans.staging import parse_messages, stage_history
from ridewright.plans.wide import enrich_rides
from ridewright.schemas import HISTORY_SCHEMA, MESSAGE_SCHEMA, OBT_COLUMNS, RIDE_SCHEMA
from ridewright.sources.topic import with_decoded_value

# Watermark of the wide table: declared on booking time. The enrichment joins are
# stateless, so it drops nothing; it only bounds state of any later stateful step.
WATERMARK_DELAY = "3 minutes"

RAW_MESSAGE_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, StructField("rides", StringType(), True)])


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Materialise a stream as an append-only Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(path)


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a Parquet table folder, read incrementally."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def ingest_messages(messages: DataFrame, raw_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append every topic message, value decoded to text in ``rides``, to the raw message table.

    Nothing is parsed, filtered or deduplicated: redeliveries stay separate rows.
    The source decides the batch bound (``maxOffsetsPerTrigger`` for the topic,
    ``maxFilesPerTrigger`` for captured files).
    """
    return append_stream(with_decoded_value(messages), raw_path, checkpoint, **trigger)


def staging_stream(
    spark: SparkSession,
    raw_history_path: str,
    raw_messages_path: str,
    strict: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both flows as one stream of staged rides.

    They are unioned inside one query: two streaming file sinks on one folder
    would share a commit log and lose one flow's rows.
    """
    history = stage_history(stream_table(spark, raw_history_path, HISTORY_SCHEMA, max_files_per_trigger), strict)
    messages = parse_messages(
        stream_table(spark, raw_messages_path, RAW_MESSAGE_SCHEMA, max_files_per_trigger), strict=strict
    )
    return history.unionByName(messages)


def wide_table_stream(
    spark: SparkSession,
    staging_path: str,
    read_lookups: Callable[[], dict[str, DataFrame]],
    versions: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Staged rides with the watermark declared, enriched into the 58-column wide table.

    ``read_lookups`` is called when the query is built, so every run sees the
    lookups as they are then (a Parquet listing is fixed once read).
    """
    return widened(stream_table(spark, staging_path, RIDE_SCHEMA, max_files_per_trigger), read_lookups(), versions)


def widened(rides: DataFrame, lookups: dict[str, DataFrame], versions: str = "latest") -> DataFrame:
    """A stream of staged rides, watermarked and joined to the lookups."""
    rides = rides.withWatermark("booking_timestamp", WATERMARK_DELAY)
    return enrich_rides(rides, lookups, versions).select(*OBT_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""The ride topic as a stream of broker messages, and publishing rides to it.

Live: Spark's Kafka source and sink (any broker speaking the Kafka protocol,
SASL_SSL with PLAIN login; the secret is read from the Spark configuration,
never from code). Offline: captured messages stored as Parquet files in the
same envelope schema, read as a file stream. Both give the columns ``key,
value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.functions.payload import decode_value, encode_ride
from ridewright.schemas import MESSAGE_SCHEMA
from ridewright.session import run_dir
from ridewright.sources.landing import table_exists, write_once

# Offsets per micro-batch and consumer timeouts of the ride ingest.
MAX_OFFSETS_PER_TRIGGER = 10_000
# A trigger's messages lie in several files, as one task reads a file and parsing takes most of the time.
FILES_PER_TRIGGER = 10
MESSAGES_PER_FILE = MAX_OFFSETS_PER_TRIGGER // FILES_PER_TRIGGER
CONSUMER_TIMEOUT_MS = 10_000


def topic_options(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    jaas_config_key: str = "spark.ridewright.topic.jaas",
    max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Kafka source options: earliest offsets, bounded triggers, fail on data loss.

    The SASL login (``sasl.jaas.config``) comes from the Spark setting named by
    ``jaas_config_key``; without it the connection is unauthenticated.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "failOnDataLoss": "true",
        "kafka.request.timeout.ms": str(CONSUMER_TIMEOUT_MS),
        "kafka.session.timeout.ms": str(CONSUMER_TIMEOUT_MS),
    }
    options.update(login_options(spark, jaas_config_key))
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def login_options(spark: SparkSession, jaas_config_key: str = "spark.ridewright.topic.jaas") -> dict[str, str]:
    """SASL_SSL with PLAIN login when the Spark setting ``jaas_config_key`` holds the login; else none."""
    jaas = spark.conf.get(jaas_config_key, None)
    if not jaas:
        return {}
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
    }


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The live topic as a streaming DataFrame of broker messages."""
    return spark.readStream.format("kafka").options(**options).load()


def capture_messages(messages: DataFrame, folder: str) -> None:
    """Write captured messages as a topic folder, once. The files of one trigger have no more of them than it may read."""
    write_once(messages, folder, maxRecordsPerFile=MESSAGES_PER_FILE)


def read_captured_topic(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Captured messages (Parquet, envelope schema) as a stream, oldest files first.

    A trigger reads ``max_files_per_trigger`` files, each in a task of its own. By default those are
    at most ``MAX_OFFSETS_PER_TRIGGER`` messages of a folder that this module wrote.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)


def with_decoded_value(messages: DataFrame) -> DataFrame:
    """The seven envelope columns plus ``rides``, the value as UTF-8 text."""
    return messages.select(*[f.name for f in MESSAGE_SCHEMA.fields], decode_value("value").alias("rides"))


def ride_messages(rides: DataFrame) -> DataFrame:
    """One keyless message per ride: null ``key`` and the ride as a JSON object in ``value``."""
    return rides.select(F.lit(None).cast("binary").alias("key"), encode_ride().alias("value"))


def publish(
    rides: DataFrame,
    bootstrap_servers: str,
    topic: str,
    extra_options: dict[str, str] | None = None,
    jaas_config_key: str = "spark.ridewright.topic.jaas",
) -> None:
    """Send every ride to the topic with Spark's Kafka sink; a failed send fails the job.

    The login comes from the Spark setting ``jaas_config_key``, as for reading.
    """
    (
        ride_messages(rides)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**login_options(rides.sparkSession, jaas_config_key))
        .options(**(extra_options or {}))
        .save()
    )


def publish_offline(rides: DataFrame, folder: str, topic: str) -> None:
    """Append every ride to a topic kept as message files in ``folder``, for want of a broker.

    A partition's new messages take the offsets after its last one, without gaps. Each write task
    fills one topic partition, so offsets follow from the tasks' counts and nothing is sorted. A
    failed write fails the job and leaves no messages.
    """
    spark = rides.sparkSession
    written = run_dir(spark, "unnumbered-messages")
    # Stored first, as a repeated task may number its rows in another way. The upper bits name the task.
    ride_messages(rides).withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
    messages = spark.read.schema("key binary, value binary, row long").parquet(written).withColumn("task", F.shiftright("row", 33))
    last = {0: -1}
    if table_exists(spark, folder):
        stored = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).where(F.col("topic") == topic)
        last = dict(stored.groupBy("partition").agg(F.max("offset")).collect()) or last  # a row per partition
    partitions, places = sorted(last), []
    for task, count in sorted(messages.groupBy("task").count().collect()):  # a row per task
        partition = partitions[task % len(partitions)]
        places.append((task, partition, last[partition] + 1 - (task << 33)))
        last[partition] += count
    numbered = messages.join(F.broadcast(spark.createDataFrame(places, "task long, partition int, shift long")), "task")
    numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("row") + F.col("shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    ).write.mode("append").option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(folder)

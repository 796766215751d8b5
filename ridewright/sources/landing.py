"""Landing listed datasets as raw JSON and loading raw tables.

The dataset list drives landing: each distinct listed name that exists at the
source is written as JSON Lines (one object per record, nulls kept), which
later readers split across tasks, unlike one pretty-printed array per file.
Names with no dataset are reported, and the run fails naming them only after
every found dataset has landed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.schemas import LOOKUPS
from ridewright.sources.tables import dataset_path


# Landed timestamps keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The dataset list: one row per entry, repeats and nulls kept, names unchanged.

    ``fmt="json"`` reads the landed form, a JSON array of ``{"file": ...}``.
    """
    if fmt == "json":
        return spark.read.schema("file string").json(path, multiLine=True)
    return spark.read.format(fmt).load(path).select(F.col("file").cast("string"))


def read_json_dataset(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """A landed JSON dataset; JSON Lines by default, pretty-printed arrays with ``multiline``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path, multiLine=multiline)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable table is stored at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def write_completed(spark: SparkSession, path: str) -> bool:
    """Whether a batch write to ``path`` finished: its committer left a ``_SUCCESS`` marker.

    A write interrupted part-way leaves a folder without one (possibly with some
    files in it), which must not be taken for a finished table.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


class UnfinishedTable(RuntimeError):
    """Raised when a write-once target holds files but no finished write."""


def write_once(df: DataFrame, target: str, **options) -> bool:
    """Write ``df`` as Parquet to ``target`` unless a finished write is already there.

    Returns True when written now, False when a finished table was found. A
    folder left by an interrupted write is reported, never overwritten or taken
    as complete: deleting it is for whoever knows what it holds.
    """
    spark = df.sparkSession
    if write_completed(spark, target):
        return False
    try:
        df.write.mode("errorifexists").options(**options).parquet(target)
    except AnalysisException as error:
        if "PATH_ALREADY_EXISTS" not in str(error):
            raise
        raise UnfinishedTable(f"{target} holds an unfinished earlier write; remove it to load again") from error
    return True


class MissingDatasets(RuntimeError):
    """Raised after landing when listed datasets were not found at the source."""

    def __init__(self, names: list[str]):
        super().__init__("datasets listed but not found: " + ", ".join(names))
        self.names = names


@dataclass
class LandingReport:
    """Outcome of one landing run: (name, landed, rows) per listed name."""

    rows: list[tuple[str, bool, int | None]]

    @property
    def missing(self) -> list[str]:
        return [name for name, landed, _ in self.rows if not landed]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "file string, landed boolean, rows bigint")

    def raise_for_missing(self) -> None:
        if self.missing:
            raise MissingDatasets(self.missing)


def land_datasets(
    spark: SparkSession,
    manifest: DataFrame,
    source_folder: str,
    landing_folder: str,
    fail_on_missing: bool = True,
) -> LandingReport:
    """Land every distinct non-null listed dataset from ``source_folder`` as JSON Lines.

    Each found dataset is written whole to ``landing_folder/<name>`` with every
    field, nulls included, and its landed record count is read back from the
    written files. With ``fail_on_missing`` the run raises ``MissingDatasets``
    after landing everything it found.
    """
    # The list is control input: a handful of names, so it is fine on the driver.
    names = sorted(r["file"] for r in manifest.where(F.col("file").isNotNull()).distinct().collect())
    rows: list[tuple[str, bool, int | None]] = []
    for name in names:
        # A name is a name, not a pattern that other datasets may match.
        source = dataset_path(source_folder, re.sub(r"([*?\[\]{}\\])", r"\\\1", name))
        if not table_exists(spark, source):
            rows.append((name, False, None))
            continue
        target = f"{landing_folder.rstrip('/')}/{name}"
        spark.read.parquet(source).write.mode("overwrite").options(
            ignoreNullFields="false", timestampFormat=TIMESTAMP_FORMAT
        ).json(target)
        rows.append((name, True, spark.read.text(target).count()))
    report = LandingReport(rows)
    if fail_on_missing:
        report.raise_for_missing()
    return report


def append_snapshot(snapshot: DataFrame, target: str) -> tuple[int, int]:
    """Append every snapshot row unchanged to the raw table at ``target``, creating it when absent.

    Returns (rows loaded, rows in the table after the load).
    """
    spark = snapshot.sparkSession
    loaded = snapshot.count()
    snapshot.write.mode("append").parquet(target)
    return loaded, spark.read.parquet(target).count()


def load_once(source: DataFrame, target: str) -> bool:
    """Write ``source`` to ``target`` only when no finished table is there yet; True when written."""
    return write_once(source, target)


def load_landed_datasets(
    spark: SparkSession,
    report: LandingReport,
    landing_folder: str,
    raw_folder: str,
    schemas: dict,
    snapshot_names: tuple[str, ...] = tuple(LOOKUPS),
) -> DataFrame:
    """Load every landed dataset of a landing run into its raw table.

    Names in ``snapshot_names`` (the lookups) are appended whole as a new
    snapshot on every run; every other landed dataset (the ride history, or
    anything else listed) is loaded only if its raw table does not exist yet, so
    a rerun never duplicates it. Each landed file is read back as JSON Lines
    with the dataset's known schema (``schemas``), so no inference pass is
    needed. Returns (table_name, rows_loaded, rows_total) per landed dataset; a
    skipped load reports 0 rows loaded.
    """
    rows = []
    for name, landed, _ in report.rows:
        if not landed or name not in schemas:
            continue
        snapshot = read_json_dataset(spark, f"{landing_folder.rstrip('/')}/{name}", schema=schemas[name])
        target = f"{raw_folder.rstrip('/')}/{name}"
        if name in snapshot_names:
            rows.append((name, *append_snapshot(snapshot, target)))
        else:
            written = load_once(snapshot, target)
            total = spark.read.parquet(target).count()
            rows.append((name, total if written else 0, total))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_total bigint")

"""Structured Streaming over arriving booking-snapshot files.

Booking snapshots arrive as files (one per hotel and extract date), sometimes
days late and sometimes re-sent. Each job reads the drop folder with the file
source, processes each micro-batch in `foreachBatch`, and merges it into a
versioned state table (see `roomcast.sources.store`):

* the merges are order-independent (a max by a total order, or a set union
  keyed by file id), so the result does not depend on arrival order or batch
  boundaries;
* batch `n` reads the newest state version below `n` and writes version `n`,
  so a batch replayed after a failure rewrites the same version;
* the checkpoint records which files were processed, so a stop and restart
  neither loses nor repeats a file.

A file's rows always land in one micro-batch, so per-file summaries are whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.functions.columns import null_nan, same_name
from roomcast.operators.timeseries import keep_first
from roomcast.session import ensure_checkpoint_dir
from roomcast.sources import store

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("property_id", T.StringType()),
        T.StructField("hotel_label", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("stay_date", T.DateType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("ooo", T.DoubleType()),
        T.StructField("sold", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("pickup_1d", T.DoubleType()),
    ]
)

_MEASURES = ("capacity", "ooo", "sold", "revenue", "pickup_1d")


def snapshot_stream(spark: SparkSession, drop_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The drop folder as a stream of snapshot rows (explicit schema, no inference)."""
    return (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(drop_dir)
    )


def file_summaries(rows: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per snapshot file: its property, dates, label validity, nights and rooms on the books.

    Each row is judged by its own label; a file is valid if any row is, and only
    its valid rows count. n_nights counts distinct non-NULL nights after the extract date; the rooms
    sum takes one row per night (identical repeats count once).
    """
    labelled = rows.join(hotels.select("property_id", "hotel_name"), "property_id", "left").withColumn(
        "is_valid", F.coalesce(same_name("hotel_label", "hotel_name"), F.lit(False))
    )
    files = labelled.groupBy("snapshot_id").agg(
        F.min("property_id").alias("property_id"),
        F.min("extract_date").alias("extract_date"),
        F.min("received_at").alias("received_at"),
        F.bool_or("is_valid").alias("is_valid"),
    )
    nights = labelled.filter(F.col("is_valid") & F.col("stay_date").isNotNull() & (F.col("stay_date") > F.col("extract_date"))).select(
        "snapshot_id", "stay_date", *[null_nan(F.col(c)).alias(c) for c in _MEASURES]
    )
    nights = keep_first(nights, ["snapshot_id"], ["stay_date"], [F.col(c).asc_nulls_last() for c in _MEASURES])
    per_night = nights.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_nights"), F.sum("sold").alias("bob_sold_total"))
    out = files.join(per_night, "snapshot_id", "left")
    return out.withColumn("n_nights", F.coalesce(F.col("n_nights"), F.lit(0)).cast("long"))


KEPT_COLUMNS = ["property_id", "snapshot_id", "extract_date", "received_at", "n_nights", "bob_sold_total"]


def keep_newest(candidates: DataFrame) -> DataFrame:
    """Per property the newest file: latest extract_date, then received_at, then snapshot_id.

    A max under a total order, so merging in any order gives the same result.
    """
    best = candidates.groupBy("property_id").agg(
        F.max(F.struct("extract_date", "received_at", "snapshot_id", "n_nights", "bob_sold_total")).alias("b")
    )
    return best.select("property_id", "b.snapshot_id", "b.extract_date", "b.received_at", "b.n_nights", "b.bob_sold_total")


FILE_COLUMNS = ["snapshot_id", "property_id", "extract_date", "received_at"]


def unique_files(rows: DataFrame) -> DataFrame:
    """One row per snapshot file (a re-read file adds nothing)."""
    return rows.groupBy("snapshot_id").agg(
        F.min("property_id").alias("property_id"), F.min("extract_date").alias("extract_date"), F.min("received_at").alias("received_at")
    )


def _previous(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    versions = [v for v in store._versions(spark, os.path.join(root, table)) if v < batch_id]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, table, f"v={versions[-1]}"))


def latest_snapshot_batch(hotels: DataFrame, root: str, table: str = "latest_snapshots") -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging a micro-batch into the kept-newest-snapshot table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = file_summaries(batch, hotels).filter("is_valid").select(*KEPT_COLUMNS)
        previous = _previous(spark, root, table, batch_id)
        candidates = files if previous is None else previous.select(*KEPT_COLUMNS).unionByName(files)
        store.write_version(keep_newest(candidates), root, table, version=batch_id)

    return merge


def seen_files_batch(root: str, table: str = "snapshot_files") -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding a micro-batch's files to the seen-files table.

    A batch writes only its own files; repeats between batches are removed on reading.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.write_version(unique_files(batch), root, table, version=batch_id)

    return merge


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file now in the drop folder, in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def arrival_lateness(files: DataFrame) -> DataFrame:
    """Per property and extract month: files, late files, re-sent files and the largest delay in days."""
    first_arrival = files.groupBy("property_id", "extract_date").agg(F.min("received_at").alias("__first"))
    rows = files.join(first_arrival, ["property_id", "extract_date"])
    late = F.col("received_at") >= F.date_add("extract_date", 1).cast("timestamp")
    delay = F.datediff(F.to_date("received_at"), F.col("extract_date"))
    return rows.groupBy("property_id", F.trunc("extract_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("received_at") > F.col("__first")).alias("n_resent"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh state and checkpoint folders for one job run, under the shared checkpoint folder."""
    base = os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")


def keep_latest_snapshots(spark: SparkSession, drop_dir: str, hotels: DataFrame, state_root: str, checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run (or resume) the stream over `drop_dir` and return the kept snapshot per property."""
    run_available(snapshot_stream(spark, drop_dir, max_files_per_trigger), latest_snapshot_batch(hotels, state_root), checkpoint)
    out = store.read_latest(spark, state_root, "latest_snapshots")
    if out is None:
        return spark.createDataFrame([], T.StructType([f for f in keep_newest_schema().fields]))
    return out.select(*KEPT_COLUMNS)


def keep_newest_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("property_id", T.StringType()),
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("extract_date", T.DateType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("n_nights", T.LongType()),
            T.StructField("bob_sold_total", T.DoubleType()),
        ]
    )


def track_lateness(spark: SparkSession, drop_dir: str, state_root: str, checkpoint: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run (or resume) the stream over `drop_dir` and return lateness per property and month."""
    run_available(snapshot_stream(spark, drop_dir, max_files_per_trigger), seen_files_batch(state_root), checkpoint)
    files = store.read_all(spark, state_root, "snapshot_files")
    if files is None:
        files = spark.createDataFrame([], T.StructType([f for f in SNAPSHOT_SCHEMA.fields if f.name in FILE_COLUMNS]))
    return arrival_lateness(unique_files(files))

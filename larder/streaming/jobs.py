"""Structured Streaming versions of the catalog and monitoring jobs.

Each job reads its table as a file stream. Every micro-batch becomes a folder of a
keyed table (see :mod:`larder.sources.store`), named by the stream and the
batch's number, so a batch that is repeated after a restart adds nothing and
streams with checkpoints of their own don't meet. No row is dropped for
arriving late.

* Catalog upsert: newest version of every recipe, whatever the arrival order.
* Training monitor: the latest row of every batch, and from them the metrics of
  the epochs that a micro-batch touches.
* Generation monitor: what the hourly counts need of every generation, once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import text as tx
from larder.operators import training
from larder.session import read_small_file, write_marker
from larder.sources import store
from larder.sources.tables import BATCH_LOSS_SCHEMA, GENERATION_SCHEMA, RECIPE_SCHEMA, RECIPE_VERSIONS

#: Key and version columns of the tables that the monitors keep.
BATCH_VERSIONS = (training.BATCH_KEY, ["logged_at", "loss", "accuracy"])
EPOCH_VERSIONS = (training.EPOCH_KEY, ["_seen"])
GENERATION_VERSIONS = (["generation_id"], ["created_at"])


def as_stream_path(path: str) -> str:
    """A path the file-stream source accepts for a folder or a single file.

    The file source only watches folders or glob patterns, so a single-file
    table is watched through a one-file glob of its own name.
    """
    from larder.session import _hadoop_path
    try:
        fs, hpath = _hadoop_path(SparkSession.getActiveSession(), path)
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:
        import os
        is_file = os.path.isfile(path)
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]" if is_file else path


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet table as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


def _start(stream: DataFrame, handler, checkpoint_path: str, once: bool):
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _writer(spark: SparkSession, checkpoint_path: str) -> str:
    """A name for the stream that lasts as long as its checkpoint."""
    marker = f"{checkpoint_path.rstrip('/')}/_writer"
    name = read_small_file(spark, marker)
    if not name:
        name = uuid.uuid4().hex
        write_marker(spark, marker, name)
    return name


def start_catalog_upsert(spark: SparkSession, source_path: str, catalog_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream recipe versions from ``source_path`` into the catalog table."""
    writer = _writer(spark, checkpoint_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge_into(batch.sparkSession, catalog_path, batch, *RECIPE_VERSIONS, f"{writer}-{batch_id}")

    stream = table_stream(spark, source_path, RECIPE_SCHEMA, max_files_per_trigger)
    return _start(stream, merge, checkpoint_path, once)


def touched_epochs(batches: DataFrame, news: DataFrame) -> DataFrame:
    """The rows of ``batches`` whose run, epoch and split occur in ``news``.

    The range of runs and epochs is looked up first, as the scan can skip files by it.
    """
    span = news.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("run_id", "epoch") for f in (F.min, F.max))).first()
    near = [F.col(c).between(span[f"min_{c}"], span[f"max_{c}"]) for c in ("run_id", "epoch")]
    return batches.where(near[0] & near[1]).join(news.select(*training.EPOCH_KEY).distinct(), training.EPOCH_KEY, "left_semi")


def start_training_monitor(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream the batch log; maintain ``<table>/batches`` and ``<table>/epochs``.

    An epoch's metrics are versioned by the sum of its batches' log times. It
    grows with every new or newer batch, so metrics from more data always win.
    """
    writer = _writer(spark, checkpoint_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"{writer}-{batch_id}"
        store.merge_into(session, f"{table_path}/batches", batch, *BATCH_VERSIONS, name)
        current = touched_epochs(store.read_keyed_table(session, f"{table_path}/batches", *BATCH_VERSIONS), batch)
        seen = F.sum(F.unix_micros("logged_at").cast("decimal(38,0)")).alias("_seen")
        store.merge_into(session, f"{table_path}/epochs", training.epoch_metrics(current, seen), *EPOCH_VERSIONS, name)

    stream = table_stream(spark, source_path, BATCH_LOSS_SCHEMA, max_files_per_trigger)
    return _start(stream, merge, checkpoint_path, once)


def read_epoch_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The epoch metrics that a training monitor keeps."""
    return store.read_keyed_table(spark, f"{table_path}/epochs", *EPOCH_VERSIONS).drop("_seen")


def generation_flags(generations: DataFrame) -> DataFrame:
    """What the hourly counts need of each generation."""
    return generations.select("generation_id", "run_id", "created_at", F.col("error").isNotNull().alias("failed"),
                              (F.col("text").isNull() | tx.lacks_marker("text")).alias("format_error"))


def hourly_generation_counts(flags: DataFrame) -> DataFrame:
    """Per run and UTC hour of ``created_at``: rows, failures and format errors."""
    return flags.groupBy("run_id", F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed"),
        F.count_if("format_error").alias("n_format_errors"),
    ).select("run_id", F.col("w.start").alias("window_start"), "n", "n_failed", "n_format_errors")


def start_generation_monitor(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream generations; keep one small row of each at ``table_path``, from which the hourly counts follow."""
    writer = _writer(spark, checkpoint_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge_into(batch.sparkSession, table_path, batch, *GENERATION_VERSIONS, f"{writer}-{batch_id}")

    flags = generation_flags(table_stream(spark, source_path, GENERATION_SCHEMA, max_files_per_trigger))
    return _start(flags, merge, checkpoint_path, once)


def read_monitor_table(spark: SparkSession, path: str) -> DataFrame:
    """Hourly counts over all generations that a monitor has seen."""
    return hourly_generation_counts(store.read_keyed_table(spark, path, *GENERATION_VERSIONS))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has consumed what there is; fail if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def streaming_catalog_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole recipes stream into a fresh catalog table and read it."""
    from larder.session import scratch_path
    from larder.sources.tables import table_path
    root = scratch_path(spark, "catalog-stream")
    run_to_end(start_catalog_upsert(spark, table_path(tables_dir, "recipes"), f"{root}/catalog",
                                     f"{root}/checkpoint"))
    return store.read_keyed_table(spark, f"{root}/catalog", *RECIPE_VERSIONS)


def streaming_training_monitor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole batch-log stream and read the epoch metrics table."""
    from larder.session import scratch_path
    from larder.sources.tables import table_path
    root = scratch_path(spark, "training-stream")
    run_to_end(start_training_monitor(spark, table_path(tables_dir, "batch_losses"), f"{root}/table",
                                       f"{root}/checkpoint"))
    return read_epoch_table(spark, f"{root}/table")


def streaming_generation_monitor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole generations stream and read the hourly counts table."""
    from larder.session import scratch_path
    from larder.sources.tables import table_path
    root = scratch_path(spark, "generation-stream")
    run_to_end(start_generation_monitor(spark, table_path(tables_dir, "generations"), f"{root}/table",
                                         f"{root}/checkpoint"))
    return read_monitor_table(spark, f"{root}/table")

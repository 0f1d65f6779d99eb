"""Intermediate tables in shared storage and broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import scratch_path, ship_package

#: Texts differ much in length, so the batches sent to Python are bounded by bytes as well as rows.
BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20)}

#: A table is broadcast only if it has at most this many (narrow) rows.
BROADCAST_ROWS = 200_000


def prepare_python(spark: SparkSession) -> None:
    """Let tasks import this package, and bound the session's Arrow batches."""
    ship_package(spark)
    for key, value in BATCH_BYTES.items():
        spark.conf.set(key, value)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs read the files, so neither an expensive step nor a lost
    executor makes Spark repeat what came before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_broadcast(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if a count proves it small; else Spark shuffles it."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

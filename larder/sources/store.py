"""Keyed Parquet tables that take newer versions of their rows, and sets that are built once.

A keyed table is a folder of Parquet files. Each merge and each micro-batch adds
a folder ``<table>/merge=<name>`` that never changes again; readers take the
newest version of every key over all of them. So a merge that is repeated, or
that stopped midway and runs again, changes nothing, and writers don't wait for
one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import path_exists, read_small_file, rename_path, write_marker

COMPLETE_MARKER = "_COMPLETE"


def newest_versions(df: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` tuple."""
    others = [c for c in df.columns if c not in key and c not in version]
    best = df.groupBy(*key).agg(F.max(F.struct(*version, *others)).alias("_v"))
    return best.select(*[F.col(c) if c in key else F.col(f"_v.{c}").alias(c) for c in df.columns])


def read_keyed_table(spark: SparkSession, path: str, key: list[str], version: list[str]) -> DataFrame:
    """The table's current rows, one for each key. Filters on the key reach the files."""
    return newest_versions(spark.read.parquet(path).drop("merge"), key, version)


def merge_into(spark: SparkSession, path: str, updates: DataFrame, key: list[str], version: list[str],
               name: str | None = None) -> None:
    """Merge ``updates`` into the table at ``path``, which is created if absent; newest versions win.

    A stream names each micro-batch; of one that comes again, the first copy
    stands. Rows lie in key order, so readers of a few keys skip most of a file.
    """
    folder = f"{path}/merge={name or uuid.uuid4().hex}"
    if not path_exists(spark, folder):
        # readers ignore folders whose name begins with an underscore
        draft = f"{path}/_drafts/{uuid.uuid4().hex}"
        newest_versions(updates, key, version).sortWithinPartitions(*key).write.parquet(draft)
        rename_path(spark, draft, folder)


def materialize(spark: SparkSession, path: str, build, fmt: str = "parquet") -> DataFrame:
    """Return the complete copy under ``path``, building it if absent.

    Each build writes a folder of its own. The marker file, written last, names
    the complete one, so what a stopped run left is never read.
    """
    marker = f"{path.rstrip('/')}/{COMPLETE_MARKER}"
    if not path_exists(spark, marker):
        folder = f"copy-{uuid.uuid4().hex}"
        build().write.format(fmt).save(f"{path}/{folder}")
        write_marker(spark, marker, folder)
    return spark.read.format(fmt).load(f"{path}/{read_small_file(spark, marker)}")

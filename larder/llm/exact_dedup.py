"""Exact deduplication of documents with keyed streaming state.

A file stream feeds a registry whose state never expires: for each SHA-256
digest of a text it holds the number of rows, the identifier of the row that
stays, and where that row's text lies (file and row). The state is kept on disk
(RocksDB) and saved in the registry's folder, so a later call only reads files
that arrived since. Where a digest was hit twice, whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.tables import maybe_broadcast, written

#: Keep state on disk, save only what each batch changes, and reserve no space ahead: stores may be many and small.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(rows: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``digest``, the row's identifier with its file and row number, and ``text``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return rows.select(
        digest(text).alias("digest"), text.alias("text"),
        F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("place"))


def register_files(spark: SparkSession, path: str, schema: StructType, registry: str, id_column: str = "doc_id",
                   text_column: str = "text", digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Add the Parquet files at ``path`` that ``registry`` hasn't seen, and return its entries.

    An entry is ``digest, place, group_size``. ``place`` is the row with the
    largest identifier (then file and row). The partial counts of each task are
    merged, so a text that fills a third of the input is one small state row.
    """
    files = f"{path[:-1]}[{path[-1]}]"  # as a pattern, the path may also be a single file
    stream = spark.readStream.schema(schema).parquet(files)
    entries = _located(stream, id_column, text_column, digest).groupBy("digest").agg(
        F.max("place").alias("place"), F.count("*").alias("group_size"))

    def save(batch: DataFrame, number: int) -> None:  # a batch that comes again adds equal entries, which merge below
        batch.write.mode("append").parquet(f"{registry}/entries/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (entries.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
                 .option("checkpointLocation", f"{registry}/state").start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    saved = spark.read.schema(entries.schema).option("basePath", f"{registry}/entries").parquet(f"{registry}/entries/*")
    return saved.groupBy("digest").agg(F.max_by("place", "group_size").alias("place"),
                                       F.max("group_size").alias("group_size"))


def exact_duplicates(spark: SparkSession, path: str, registry: str, id_column: str = "doc_id",
                     text_column: str = "text", digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Say for every row of the Parquet table at ``path`` which row of equal text stays.

    Returns ``id, keep_id, group_size, kept, digest, kept_file, kept_row``. A null
    text counts as empty. The largest identifier stays; a null identifier comes
    last, and of rows that repeat it the last by file and row. An empty table
    gives no rows. Other columns are never read.
    """
    table = spark.read.parquet(path)
    entries = register_files(spark, path, table.schema, registry, id_column, text_column, digest)
    rows = _located(table, id_column, text_column, digest)
    hits = maybe_broadcast(written(entries.where("group_size > 1"), "hits"))

    compared = rows.join(hits.select("digest"), "digest").groupBy("digest").agg(
        F.min("text").alias("first"), F.max("text").alias("last"))
    clashes = written(compared.where("first != last").select("digest"), "clashes")
    found = rows.drop("text").join(hits.withColumnRenamed("place", "keeper"), "digest", "left")
    if not clashes.isEmpty():  # different texts under one digest are grouped by the texts themselves
        exact = rows.join(clashes, "digest")
        groups = exact.groupBy("digest", "text").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            exact.join(groups, ["digest", "text"]).drop("text"))
    keeper = F.coalesce("keeper", "place")
    return found.select(
        F.col("place.id").alias("id"), keeper["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (keeper == F.col("place")).alias("kept"),
        "digest", keeper["file"].alias("kept_file"), keeper["row"].alias("kept_row"))

"""Photo archives and photo-store listings as DataFrames.

``read_photo_store`` lists a folder tree with Spark's ``binaryFile`` source.
``expand_archives`` turns rows holding zip or tar archives into one row per
image member; each archive is opened inside the task that holds it
(``mapInArrow``), so archives are processed in parallel and never pass
through the driver. RAR needs the optional ``rarfile`` package.
"""

from __future__ import annotations

import io
import re
import tarfile
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import ship_package, spread_for_python

_IMAGE = re.compile(r"\.(jpg|jpeg|png)$", re.IGNORECASE)

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

_MEMBERS = pa.schema([("archive_path", pa.string()), ("member", pa.string()), ("file_name", pa.string()),
                      ("length", pa.int64()), ("content", pa.binary()), ("error", pa.string())])

#: Unpacked bytes and files that a task hands on at once, however large an archive is.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 10_000


def read_photo_store(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively): path, file_name, length, modified_at, content.

    Note that ``binaryFile`` skips empty files and names starting with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "length",
                        F.col("modificationTime").alias("modified_at"), "content")


def _members(content: pa.Buffer):
    data = pa.BufferReader(content)
    if zipfile.is_zipfile(data):
        with zipfile.ZipFile(data) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    yield info.filename, lambda info=info: zf.read(info)
        return
    data.seek(0)
    try:
        with tarfile.open(fileobj=data) as tf:
            for member in tf:
                if member.isfile():
                    yield member.name, lambda member=member: tf.extractfile(member).read()
        return
    except tarfile.TarError:
        pass
    try:
        import rarfile
    except ImportError as exc:
        raise ValueError("not a zip or tar archive, and rarfile is not installed") from exc
    with rarfile.RarFile(io.BytesIO(content)) as rf:
        for info in rf.infolist():
            if not info.isdir():
                yield info.filename, lambda info=info: rf.read(info)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), _MEMBERS)], schema=_MEMBERS)


def _expand(batches):
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                for name, read in _members(content.as_buffer() if content.is_valid else pa.py_buffer(b"")):
                    if not _IMAGE.search(name):
                        continue
                    blob = read()
                    rows.append((path, name, name.rsplit("/", 1)[-1], len(blob), blob, None))
                    size += len(blob)
                    if size > BATCH_BYTES or len(rows) == BATCH_ROWS:
                        yield _rows(rows)
                        rows, size = [], 0
            except Exception as exc:
                rows.append((path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
    if rows:
        yield _rows(rows)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per image member of each ``(path, content)`` archive row.

    Unreadable archives give one row with a null member and an ``error``.
    """
    ship_package(archives.sparkSession)
    return spread_for_python(archives.select("path", "content")).mapInArrow(_expand, MEMBER_SCHEMA)

"""Photos from delivered zip archives: the latest sound copy of each path.

An archive's table of contents is read first. Its files are then dealt to tasks
one by one, still packed, so an archive with very many photos is unpacked by the
whole cluster. Copies are compared by their place in the deliveries alone; photo
bytes only move to the copy that wins.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ingredients import broadcast_if_small
from larder.session import scratch_path, ship_package

PHOTO_ENDINGS = (".jpg", ".jpeg", ".png")
#: Packed bytes that a task hands on at once.
BATCH_BYTES = 8 << 20

_LISTED = pa.schema([("archive_id", pa.int64()), ("delivered_at", pa.timestamp("us", "UTC")), ("at", pa.int32()), ("path", pa.string()),
                     ("method", pa.int32()), ("checksum", pa.int64()), ("packed", pa.binary()), ("error", pa.string())])


def packed_file(archive: memoryview, entry: zipfile.ZipInfo) -> bytes:
    """The bytes of one file as they are stored in the archive."""
    if bytes(archive[entry.header_offset: entry.header_offset + 4]) != b"PK\x03\x04" or entry.flag_bits & 1:
        raise ValueError("encrypted, or not where the table of contents says")
    name, extra = struct.unpack_from("<HH", archive, entry.header_offset + 26)
    start = entry.header_offset + 30 + name + extra
    return bytes(archive[start: start + entry.compress_size])


def unpack(packed: bytes, method: int, checksum: int) -> bytes:
    """The file's bytes, or an error if they don't match their checksum."""
    if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise ValueError(f"compression method {method} is not supported")
    content = zlib.decompress(packed, -zlib.MAX_WBITS) if method == zipfile.ZIP_DEFLATED else packed
    if zlib.crc32(content) != checksum:
        raise ValueError("bytes don't match their checksum")
    return content


def _list_photos(batches):
    """Rows of ``_LISTED``: each photo in its packed form, or one row with an error for a damaged archive."""
    rows, size = [], 0
    for batch in batches:
        for number, delivered, content in zip(*batch.columns):
            number, delivered = number.as_py(), delivered.as_py()
            archive = memoryview(content.as_buffer()) if content.is_valid else memoryview(b"")
            try:
                entries = zipfile.ZipFile(io.BytesIO(archive)).infolist()
            except (zipfile.BadZipFile, ValueError, struct.error, EOFError, NotImplementedError, UnicodeDecodeError) as error:
                rows.append((number, delivered, None, None, None, None, None, f"{type(error).__name__}: {error}"))
                continue
            for at, entry in enumerate(entries):
                if entry.filename.lower().endswith(PHOTO_ENDINGS):
                    try:
                        packed, error = packed_file(archive, entry), None
                    except (ValueError, struct.error) as broken:
                        packed, error = None, str(broken)
                    rows.append((number, delivered, at, entry.filename, entry.compress_type, entry.CRC, packed, error))
                    size += len(packed or b"")
                    if size > BATCH_BYTES:
                        yield _listed(rows)
                        rows, size = [], 0
    yield _listed(rows)


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _LISTED]
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, _LISTED)], schema=_LISTED)


def _unpack_photos(batches):
    for batch in batches:
        contents, errors = [], []
        for method, checksum, packed, error in zip(*(batch.column(name).to_pylist() for name in ("method", "checksum", "packed", "error"))):
            content = None
            if error is None:
                try:
                    content = unpack(packed, method, checksum)
                except (ValueError, zlib.error) as broken:
                    error = str(broken)
            contents.append(content)
            errors.append(error)
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(contents, pa.binary()), pa.array(errors, pa.string())],
                                         ["archive_id", "delivered_at", "at", "path", "content", "error"])


def unpack_deliveries(archives: DataFrame) -> DataFrame:
    """``archive_id, delivered_at, at, path, content, error`` of every photo in every archive, written once.

    ``at`` is the file's place in the table of contents. A damaged file has an error and
    no content; a damaged archive is one row with neither path nor content.
    """
    spark = archives.sparkSession
    ship_package(spark)
    place = "archive_id long, delivered_at timestamp, at int, path string"
    listed = archives.select("archive_id", "delivered_at", "content").mapInArrow(
        _list_photos, f"{place}, method int, checksum long, packed binary, error string")
    found = listed.repartition("archive_id", "at").mapInArrow(_unpack_photos, f"{place}, content binary, error string")
    path = scratch_path(spark, "deliveries")
    found.write.parquet(path)
    return spark.read.parquet(path)


def latest_photos(unpacked: DataFrame) -> DataFrame:
    """The photo store: for each path the sound copy that was delivered last, then by archive and place in it."""
    last = unpacked.where("error is null").groupBy("path").agg(
        F.max(F.struct("delivered_at", "archive_id", "at")).alias("last"))
    last = broadcast_if_small(last.select("path", "last.archive_id", "last.at"))
    return unpacked.join(last, ["path", "archive_id", "at"]).select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "archive_id",
        F.length("content").cast("long").alias("length"), "content")


def damaged(unpacked: DataFrame) -> DataFrame:
    """``archive_id, path, error`` of what can't be used; the path is null for a whole archive."""
    return unpacked.where("error is not null").select("archive_id", "path", "error")

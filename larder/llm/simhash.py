"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits. To find all pairs
within a few bits without comparing everything, fingerprints are cut into
segments so that a close pair differs by at most one bit in some segment. For
each segment a vantage-point tree deals the fingerprints to shards by their
Hamming distance from fixed points: by the triangle inequality, close pairs
differ by no more than the search radius there, so only fingerprints next to a
boundary are sent to both sides. Each shard goes on splitting the same way in
memory, then compares small leaves bit by bit over the whole fingerprint.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import mix
from larder.llm.components import connected_components
from larder.llm.tables import maybe_broadcast, prepare_python, written

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints that a shard gets on average before boundary copies, and that a leaf compares at once.
SHARD_SIZE, LEAF_SIZE = 4_000, 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: bit i is set if most shingle hashes (XXH64, seed 42) have it.

    A-Z are lower-cased; ASCII white space separates words. A shorter text is
    one shingle; without words the fingerprint is 0.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    shingles = [words[a:b] for a, b in zip(starts, ends[shingle_words - 1:])] or [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part: part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, version, fingerprint`` (a signed 64-bit integer) for every row; a null text counts as empty.

    ``version`` is a hash of the text, which tells rows apart that repeat an id.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
                       F.coalesce(text_column, F.lit("")).cast("binary").alias("text"))

    def compute(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))], ["id", "version", "fingerprint"])

    return docs.mapInArrow(compute, f"id {docs.schema['id'].dataType.simpleString()}, version long, fingerprint long")


class Segment:
    """One slice of the fingerprint as a metric space with its vantage points."""

    def __init__(self, number: int, low: int, high: int, radius: int):
        self.number, self.radius, self.split = number, radius, (high - low) // 2
        self.low, self.mask = np.uint64(low), np.uint64((1 << (high - low)) - 1)

    def sides(self, points: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Which fingerprints go inside and outside the ball around this level's vantage point.

        Two fingerprints within the radius in this segment always share a side.
        """
        vantage = mix(np.array([level * 64 + self.number + 1], np.uint64))[0]
        distance = np.bitwise_count(((points >> self.low) ^ vantage) & self.mask)
        return distance <= self.split, distance > self.split - self.radius


def segments(max_bits: int) -> list[Segment]:
    """Slices of which at least one differs by no more than its radius between fingerprints within ``max_bits``."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [Segment(i, edges[i], edges[i + 1], max_bits // count) for i in range(count)]


def shards(points: np.ndarray, segment: Segment, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard numbers and the fingerprints in each, boundary copies included."""
    shard = np.full(len(points), segment.number, np.int64)
    for level in range(levels):
        inside, outside = segment.sides(points, level)
        shard = np.concatenate([shard[inside] * 2, shard[outside] * 2 + 1])
        points = np.concatenate([points[inside], points[outside]])
    return shard * 64 + segment.number, points


def leaf_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints of a leaf; link each to the first one that it reaches."""
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    linked = np.flatnonzero(close.sum(axis=1) > 1)
    close, root = close[np.ix_(linked, linked)], np.arange(len(linked))
    while len(linked):
        lower = np.where(close, root[None, :], len(linked)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    moved = root != np.arange(len(linked))
    return points[linked[moved]], points[linked[root[moved]]]


def shard_links(points: np.ndarray, segment: Segment, level: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a shard which chains of close pairs connect."""
    found, todo = [], [(points, level, 0)]
    while todo:
        points, level, stalled = todo.pop()
        if len(points) <= LEAF_SIZE:
            found.append(leaf_links(points, max_bits))
        elif stalled == 8:  # one tight cluster: vantage points can't part it, so compare it in blocks
            for i in range(0, len(points), LEAF_SIZE):
                for j in range(i, len(points), LEAF_SIZE):
                    block = points[i: i + LEAF_SIZE] if i == j else np.concatenate(
                        [points[i: i + LEAF_SIZE], points[j: j + LEAF_SIZE]])
                    found.append(leaf_links(block, max_bits))
        else:
            for side in segment.sides(points, level):
                part = points[side]
                todo.append((part, level + 1, stalled + 1 if len(part) > 0.9 * len(points) else 0))
    return found


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints within ``max_bits``, enough to connect every group.

    ``prints`` is a written table with a column ``fingerprint`` of distinct values.
    """
    prepare_python(prints.sparkSession)
    parts = segments(max_bits)
    levels = max(0, int(np.ceil(np.log2(max(1, prints.count()) / SHARD_SIZE))))

    def deal(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for segment in parts:
                shard, copies = shards(points, segment, levels)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(copies.view(np.int64))], ["shard", "fingerprint"])

    def link(key, table):
        segment = parts[key[0].as_py() % 64]
        points = np.unique(table.column("fingerprint").to_numpy().view(np.uint64))
        pairs = shard_links(points, segment, levels, max_bits)
        a, b = (np.concatenate([p[i] for p in pairs] or [points[:0]]) for i in (0, 1))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints chains of close pairs connect.

    Returns ``id, version, fingerprint, component_id`` for every row; ``version`` is a
    hash of its text, the last is the smallest id of the group. Texts without words have fingerprint 0 and are
    linked like any other. Equal fingerprints meet in an aggregate, so copies
    are never paired. Null ids are passed over for ``component_id``, which is
    null only if the whole group has none. Other columns are never read.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("rows")),
                       "distinct-fingerprints")
    groups = connected_components(close_links(distinct, max_bits))
    members = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    members = members.join(groups.select("component").distinct().withColumn("joined", F.lit(True)), "component", "left")
    members = members.where("joined or rows > 1")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = maybe_broadcast(written(members.join(smallest, "component").select("fingerprint", "component_id"), "groups"))
    alone = F.col("known").isNull()
    return prints.join(found.withColumn("known", F.lit(True)), "fingerprint", "left").select(
        "id", "version", "fingerprint", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns.

    Rows that repeat an id and its text count as one document, and so do rows of
    one id in one group. Rows without an id stay only if no row of their group has one.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    dropped = maybe_broadcast(written(
        groups.where(~F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("dropped_id"), "version").distinct(),
        "dropped"))
    same = docs[id_column].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(docs[text_column]) == dropped["version"])
    return docs.join(dropped, same, "left_anti")

"""Repeated passages by a sparse suffix array that Spark sorts.

A full suffix array has a suffix for each word. Here only suffixes survive that
start where the text's content selects a position (see :mod:`larder.llm.seeds`)
and whose first words occur in two documents at least. They are sorted across
the cluster. Neighbours share the longest beginnings, so each suffix is compared
with the ones beside it, and a match is extended to the left and to the right.
That meets all partners of a suffix whose first words are rare. Where they are
frequent, partners can stand too far apart in the order: there, the runs of words
around the suffixes are also grouped by hash, which needs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import list_array, sliding_minimum, text_blocks
from larder.llm.seeds import repeated_seeds, seed_filter, word_runs
from larder.llm.substring_dedup import run_holders, run_places
from larder.llm.tables import prepare_python, written

MIN_WORDS, SEED_WORDS = 50, 10
#: Suffixes on either side that each one is compared with.
NEIGHBOURS = 3


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """Each row's words as one binary value, in an order that sorts like the words."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 4
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows.astype(">u4")))])


def _suffixes(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``after, before, id, at, seed``: hashed words from each kept position on, and backwards from it; its k-gram."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_seeds(docs, seed_words, min_words))
    back = min_words - seed_words

    def keep(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                runs = word_runs(block, seed_words, min_words)
                if not len(runs.starts):
                    continue
                # a position is selected if some run of words around it has its k-gram for the least
                least = np.zeros(len(runs.words) - min_words + 1 + 2 * back, np.uint64)
                least[runs.starts + back] = runs.least
                selected = ~sliding_minimum(~least, back + 1) == runs.grams
                at = np.flatnonzero(selected)
                at = at[known.value.has(runs.grams[at])]
                document = np.searchsorted(runs.words.bounds, at, "right") - 1
                low, high = runs.words.bounds[document], runs.words.bounds[document + 1]
                codes = (runs.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)  # 0 stands outside the text

                def around(steps, at=at, low=low, high=high, codes=codes):
                    place = at[:, None] + steps
                    inside = (place >= low[:, None]) & (place < high[:, None])
                    return np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], np.uint32(0))

                for part in (slice(i, i + 20_000) for i in range(0, len(at), 20_000)):
                    yield pa.RecordBatch.from_arrays(
                        [_fixed_binary(around(np.arange(min_words))[part]), _fixed_binary(around(-np.arange(1, back + 1))[part]),
                         batch.column(0).take(pa.array(block.first + document[part])),
                         pa.array((at - low)[part].astype(np.int32)), pa.array(runs.grams[at[part]].view(np.int64))],
                        ["after", "before", "id", "at", "seed"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(keep, f"after binary, before binary, id {kind}, at int, seed long")


def _words(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(x.as_buffer(), np.uint32) for x in column]) if len(column) else np.zeros((0, 1), np.uint32)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _compare(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Matches between neighbours of a sorted run of suffixes, then its first and last suffixes."""
    last, head = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch.select(["after", "before", "id", "at"])
        rows = pa.Table.from_batches([*([last] if last else []), batch]).combine_chunks().to_batches()[0]
        if head is None or head.num_rows < NEIGHBOURS:
            head = rows.slice(0, NEIGHBOURS)
        last = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
        after, before, at = _words(rows.column(0)), _words(rows.column(1)), rows.column(3).to_numpy()
        ids = rows.column(2).dictionary_encode().indices.to_numpy(False)
        longest = np.full(len(at), min_words - 1)
        # all matches of a suffix hold its position, so together they are one span
        start, end, other = at.copy(), at.copy(), np.arange(len(at))
        for step in range(1, NEIGHBOURS + 1):
            right, left = _common(after[step:], after[:-step]), _common(before[step:], before[:-step])
            for own, partner in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                match = (left + right >= min_words) & (ids[own] != ids[partner])
                start[own] = np.where(match, np.minimum(start[own], at[own] - left), start[own])
                end[own] = np.where(match, np.maximum(end[own], at[own] + right), end[own])
                better = np.flatnonzero(match & (left + right > longest[own]))
                mine = better + (own.start or 0)
                longest[mine] = (left + right)[better]
                other[mine] = better + (partner.start or 0)
        found = np.flatnonzero(longest >= min_words)
        empty = pa.nulls(len(found), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [rows.column(2).take(pa.array(found)), pa.array(start[found], pa.int32()), pa.array(end[found], pa.int32()),
             rows.column(2).take(pa.array(other[found])), empty, empty, pa.nulls(len(found), pa.int32())], _MATCH)
    for edge in (head, last) if head is not None else ():
        gone = pa.nulls(edge.num_rows, pa.int32())
        yield pa.RecordBatch.from_arrays([edge.column(2), gone, gone, edge.column(2), edge.column(0), edge.column(1),
                                          edge.column(3)], _MATCH)


_MATCH = ["id", "start", "end", "other", "after", "before", "at"]


def _frequent_runs(docs: DataFrame, suffixes: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``id, start, end, other``: shared runs around k-grams with more suffixes than each one is compared with."""
    frequent = (suffixes.groupBy("seed").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
                .where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") != F.col("high"))).select("seed"))
    places = run_places(docs, seed_filter(written(frequent, "frequent-seeds")), seed_words, min_words)
    return places.join(run_holders(places), ["run", "check"]).select(
        "id", F.col("at").alias("start"), (F.col("at") + min_words).alias("end"),
        F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("other"))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS,
                   seed_words: int = SEED_WORDS) -> DataFrame:
    """Where documents repeat at least ``min_words`` words of another one.

    Returns ``id, n_repeated, spans`` for documents with a repeat; a span has the
    first word, the word after the last, and the id of one document that shares
    (some of) it. All holders of a passage are reported, the first included. ASCII
    white space separates words. Rows without an id are passed over, and rows that
    repeat an id count as one document. Other columns are never read.
    """
    prepare_python(docs.sparkSession)
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = ["after", "before", "id", "at"]
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start int, end int, other {kind}, after binary, before binary, at int"
    suffixes = written(_suffixes(docs, min_words, seed_words), "suffixes")
    compared = written(suffixes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(lambda batches: _compare(batches, min_words), schema), "matches")
    # suffixes on both sides of a border between two tasks: a few for each task
    borders = (compared.where("at is not null").select(*order).distinct().coalesce(1).sortWithinPartitions(*order)
               .mapInArrow(lambda batches: _compare(batches, min_words), schema))
    matches = compared.where("at is null").union(borders.where("at is null")).select("id", "start", "end", "other")
    matches = matches.union(_frequent_runs(docs, suffixes, min_words, seed_words))

    def merge(batches):
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            found = pa.table([pa.array(row), *lists.flatten().flatten()], ["row", "start", "end", "other"]).sort_by(
                [("row", "ascending"), ("start", "ascending"), ("end", "descending"), ("other", "ascending")])
            row, start, end = (found.column(c).to_numpy().astype(np.int64) for c in ("row", "start", "end"))
            reach = np.maximum.accumulate(end + (row << 32))
            new = np.flatnonzero(np.append(True, start[1:] + (row[1:] << 32) > reach[:-1])[: len(row)])
            end = reach[np.append(new[1:], len(row))[: len(new)] - 1] - (row[new] << 32)
            spans = pa.StructArray.from_arrays(
                [pa.array(start[new], pa.int32()), pa.array(end, pa.int32()),
                 found.column("other").take(pa.array(new)).combine_chunks()], ["start", "end", "other"])
            total = np.bincount(row[new], end - start[new], len(lists)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total), list_array(spans, np.bincount(row[new], minlength=len(lists)))],
                ["id", "n_repeated", "spans"])

    return (matches.groupBy("id").agg(F.collect_list(F.struct("start", "end", "other")).alias("matches"))
            .mapInArrow(merge, f"id {kind}, n_repeated long, spans array<struct<start:int,end:int,other:{kind}>>"))

"""Removal of passages that an earlier document already has.

Seed and extend: documents meet on winnowed anchors (see
:mod:`larder.llm.seeds`). From each shared anchor a match is extended both ways
by comparing every run of words that holds the anchor; neighbouring runs that
match join into the longest repeats. A run's first holder is found by an
aggregate, so a passage of thousands of documents costs no pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import SequenceHash, list_array, text_blocks
from larder.llm.seeds import SeedFilter, repeated_seeds, word_runs
from larder.llm.tables import maybe_broadcast, prepare_python, written

MIN_WORDS = 50
_RUNS, _CHECK = SequenceHash(31), SequenceHash(37)


def run_places(docs: DataFrame, known: SeedFilter, gram: int, min_words: int) -> DataFrame:
    """``run, check, at`` and the columns of ``docs`` but for ``text``, for each run of ``min_words`` words whose least k-gram is known.

    ``run`` and ``check`` are hashes of the run's words, ``at`` is its first word.
    """
    kept = [i for i, name in enumerate(docs.columns) if name != "text"]
    names = [docs.columns[i] for i in kept]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def extend(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = word_runs(block, gram, min_words)
                near = shared.value.has(found.least)
                if near.any():
                    start, document = found.starts[near], found.documents[near]
                    check = _CHECK.slices(found.hashes, start, start + min_words) >> np.uint64(32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_RUNS.slices(found.hashes, start, start + min_words).view(np.int64)),
                         pa.array(check.astype(np.uint32).view(np.int32)),
                         pa.array((start - found.words.bounds[document]).astype(np.int32)),
                         *(batch.column(i).take(pa.array(block.first + document)) for i in kept)],
                        ["run", "check", "at", *names])

    others = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in names]
    return written(docs.mapInArrow(extend, ", ".join(["run long, check int, at int", *others])), "runs")


def run_holders(places: DataFrame) -> DataFrame:
    """``run, check, first, last``: the least and greatest id of each run that two ids have."""
    first = places.groupBy("run", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # written, so that a join shuffles both sides itself and Spark can split a run that very many documents have
    return written(first, "run-holders")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of ``min_words`` words of ``docs`` (``id, text, version``) that also stand in a row with a smaller id.

    ``version`` tells the texts of a repeated id apart. Returns ``id, version, cuts``: the word positions where each maximal repeat starts and
    ends (exclusive), in turn. Runs are compared by 96-bit hashes of their words.
    """
    prepare_python(docs.sparkSession)
    gram = (min_words + 1) // 2
    kind = docs.schema["id"].dataType.simpleString()

    def join_runs(batches):
        for batch in batches:
            cuts = []
            for starts in batch.column(2):
                covered = np.sort(starts.values.to_numpy())
                new = np.flatnonzero(np.diff(covered) > min_words)
                cuts.append(np.stack([covered[np.append(0, new + 1)],
                                      covered[np.append(new, len(covered) - 1)] + min_words], axis=1).ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], list_array(pa.array(np.concatenate([*cuts, np.zeros(0, int)]), pa.int32()),
                                                np.array([len(c) for c in cuts], int))], ["id", "version", "cuts"])

    places = run_places(docs, repeated_seeds(docs, gram, min_words), gram, min_words)
    later = places.join(run_holders(places).drop("last"), ["run", "check"]).where("first < id")
    return later.groupBy("id", "version").agg(F.collect_list("at").alias("at")).mapInArrow(
        join_runs, f"id {kind}, version int, cuts array<int>")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Cut the words of each document that repeats of at least ``min_words`` words cover.

    ASCII white space separates words. A repeat is cut where a document with a
    smaller id has the same words, judged on the input. Returns ``id, n_words,
    n_removed, kept_text`` (kept words joined by one space) and ``cuts`` (start
    and end word of each repeat, in turn). A null text has no words. A row
    without an id is left whole. Rows that repeat an id are cut one by one, each
    against the rows with smaller ids. Other columns are never read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.hash(text_column).alias("version"))
    cuts = maybe_broadcast(written(repeated_runs(docs.where("id is not null"), min_words), "cuts"))

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cuts in zip(batch.column("text").cast(pa.binary()), batch.column("cuts")):
                words = text.as_py().split()
                rest, at = [], 0
                for a, b in np.reshape(cuts.as_py() or [], (-1, 2)).astype(int).tolist():
                    rest += words[at:a]
                    at = b
                rest += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 batch.column("cuts")], ["id", "n_words", "n_removed", "kept_text", "cuts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(cuts, ["id", "version"], "left").mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept_text string, cuts array<int>")

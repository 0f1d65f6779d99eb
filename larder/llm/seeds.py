"""Content-selected word positions that occur in more than one document.

Of each run of ``length`` words, the k-gram with the least hash is selected.
Equal runs select the same k-gram wherever they stand, so a passage of at
least ``length`` words that two documents share always has a selected k-gram
in both. Everything else can be set aside before positions are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import Block, SequenceHash, Words, sliding_minimum, text_blocks
from larder.llm.tables import prepare_python, written

_GRAMS = SequenceHash(23)
#: The filter has about this many bits for each repeated k-gram, and never more than 2 ** MAX_FILTER_BITS.
BITS_EACH, MIN_FILTER_BITS, MAX_FILTER_BITS = 32, 20, 30


@dataclass
class Runs:
    """The runs of ``length`` words in a block: word and document number where each starts, its least k-gram."""

    words: Words
    hashes: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    documents: np.ndarray
    least: np.ndarray


def word_runs(block: Block, gram: int, length: int) -> Runs:
    words = block.words()
    hashes, document = words.hashes(), words.documents()
    first = np.arange(max(0, len(words) - gram + 1))
    grams = _GRAMS.slices(hashes, first, first + gram)
    starts = np.arange(max(0, len(words) - length + 1))
    starts = starts[document[starts] == document[starts + length - 1]]
    least = sliding_minimum(grams, length - gram + 1) if len(starts) else grams[:0]
    return Runs(words, hashes, grams, starts, document[starts], least[starts])


class SeedFilter:
    """A bitmap of k-gram hashes. It knows every one that was added, and may take a few others for known."""

    def __init__(self, bits: int, buckets: dict[int, bytes]):
        self.bits = bits
        self.bytes = np.zeros((1 << bits) // 8, np.uint8)
        for bucket, part in buckets.items():
            self.bytes[(bucket - 1) * 4096: bucket * 4096] = np.frombuffer(part, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64((1 << self.bits) - 1)
        return (self.bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def repeated_seeds(docs: DataFrame, gram: int, length: int) -> SeedFilter:
    """The selected k-grams that at least two ids of ``docs`` (columns ``id, text``) have."""
    spark = docs.sparkSession
    prepare_python(spark)

    def select(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                runs = word_runs(block, gram, length)
                if len(runs.starts):
                    new = np.ones(len(runs.starts), bool)
                    new[1:] = (runs.least[1:] != runs.least[:-1]) | (runs.documents[1:] != runs.documents[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(runs.least[new].view(np.int64)),
                         batch.column(0).take(pa.array(block.first + runs.documents[new]))], ["seed", "id"])

    kind = docs.schema["id"].dataType.simpleString()
    seeds = (docs.mapInArrow(select, f"seed long, id {kind}").groupBy("seed")
             .agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("seed"))
    return seed_filter(written(seeds, "seeds"))


def seed_filter(seeds: DataFrame) -> SeedFilter:
    """A filter of the k-grams in a written table with the one column ``seed``."""
    bits = int(np.clip(np.ceil(np.log2(max(1, seeds.count()) * BITS_EACH)), MIN_FILTER_BITS, MAX_FILTER_BITS))
    bit = F.col("seed").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("part"))
    return SeedFilter(bits, {r["bucket"]: r["part"] for r in parts.toLocalIterator()})

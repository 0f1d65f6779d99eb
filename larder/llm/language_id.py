"""Language identification with interpolated Kneser-Ney character models.

Each language has one model of character n-grams. An n-gram of ``ORDER``
symbols is hashed without collisions to a 24-bit number; each order's sorted
array of hashes is searched by bisection. A text gets the language whose model
needs the fewest bits a symbol, unless even that model needs more than texts of
its language do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.hashing import seeded_uniform
from larder.llm.blocks import LOWER, Block, text_blocks
from larder.llm.tables import prepare_python, written

ORDER, SYMBOL_BITS = 4, 6
UNKNOWN = "und"
#: Models are fitted on about this many texts of each language at most, drawn by a hash, and
#: their limits for rejection on an eighth as many others.
SAMPLE_TEXTS = 4_000
#: Rejected: texts beyond what this share of a language's texts needs, by ``SLACK_BITS`` a symbol or more.
CALIBRATION_SHARE, SLACK_BITS = 0.999, 1.0
#: A text of n symbols may need this much over the square root of n more: short texts vary.
SHORT_TEXT_BITS = 8.0

#: Letters a-z are symbols 1-26, bytes of other letters share 27-63; all else is 0, a gap between words.
SYMBOLS = np.zeros(256, np.uint32)
SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[0x80:0xC0] = 27 + np.arange(64) % 32
SYMBOLS[0xC0:] = 59 + np.arange(64) % 5


def ngram_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol, and where each document's begin. Gaps are one symbol long."""
    symbols = SYMBOLS[LOWER[block.data]]
    keep = symbols > 0
    keep[1:] |= keep[:-1]
    # one gap before each document, so that neighbours in a block don't matter
    sizes = np.diff(np.concatenate([[0], np.cumsum(keep)])[block.offsets]) + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    inner = np.ones(begins[-1], bool)
    inner[begins[:-1]] = False
    padded = np.zeros(begins[-1] + ORDER - 1, np.uint32)
    padded[ORDER - 1:][inner] = symbols[keep]
    codes = padded[ORDER - 1:].copy()
    for back in range(1, ORDER):
        codes |= padded[ORDER - 1 - back: len(padded) - back] << np.uint32(SYMBOL_BITS * back)
    for at in range(ORDER - 1):
        inside = begins[:-1][sizes > at] + at
        codes[inside] &= np.uint32((1 << SYMBOL_BITS * (at + 1)) - 1)
    return codes[inner], begins - np.arange(len(begins))


class KneserNey:
    """Interpolated Kneser-Ney probabilities from n-gram counts of one language."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(ORDER, 0, -1):
            sort = np.argsort(codes)
            codes, counts = codes[sort], counts[sort].astype(np.float64)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first, types = np.unique(codes >> np.uint32(SYMBOL_BITS), return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, first) if len(counts) else counts
            self.orders.append((codes, counts - discount, contexts, totals, discount * types))
            # lower orders count in how many different places a shorter n-gram was seen
            codes, counts = np.unique(codes & np.uint32((1 << SYMBOL_BITS * (order - 1)) - 1), return_counts=True)

    def probability(self, codes: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(codes), 2.0 ** -SYMBOL_BITS)
        codes = codes & np.uint32((1 << SYMBOL_BITS * (ORDER - level)) - 1)
        grams, counts, contexts, totals, spare = self.orders[level]
        lower = self.probability(codes, level + 1)
        if not len(grams):
            return lower
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        own = np.where(grams[at] == codes, counts[at], 0.0)
        context = codes >> np.uint32(SYMBOL_BITS)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        return np.where(contexts[at] == context, (own + spare[at] * lower) / totals[at], lower)


class LanguageModels:
    """The models of all languages, and the bits a symbol beyond which each rejects a text."""

    def __init__(self, models: dict[str, KneserNey], limits: dict[str, float] | None = None):
        self.languages, self.models = sorted(models), models
        self.limits = np.array([(limits or {}).get(x, np.inf) for x in self.languages])

    def entropies(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Bits a symbol for each document (row) and language (column), and the documents' symbols."""
        codes, begins = ngram_codes(block)
        sizes = np.diff(begins)
        result = np.full((len(block), len(self.languages)), np.inf)
        if not self.languages:
            return result, sizes
        (grams, rows), full = np.unique(codes, return_inverse=True), np.flatnonzero(sizes)
        for i, language in enumerate(self.languages if len(full) else []):
            bits = -np.log2(self.models[language].probability(grams)).astype(np.float32)
            result[full, i] = np.add.reduceat(bits[rows], begins[full], dtype=np.float64) / sizes[full]
        return result, sizes


def _counts(sample: DataFrame) -> DataFrame:
    """``lang, code, count`` of the n-grams of ``text, lang`` rows."""

    def count(batches):
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            names, which = languages.dictionary.to_pylist(), languages.indices.to_numpy()
            for block in text_blocks(batch.column(0)):
                codes, begins = ngram_codes(block)
                owner = np.repeat(which[block.first: block.first + len(block)], np.diff(begins)).astype(np.int64)
                found, times = np.unique(owner << 32 | codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names).take(pa.array(found >> 32)), pa.array(found & 0xFFFFFFFF), pa.array(times)],
                    ["lang", "code", "count"])

    counted = sample.mapInArrow(count, "lang string, code long, count long")
    return counted.groupBy("lang", "code").agg(F.sum("count").alias("count"))


def fit_models(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
               sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit one model for each value of ``lang_column``, and the limit beyond which texts are rejected.

    Rows with a null text or language are passed over, and equal texts of a
    language count once, so one text in many copies neither fills nor misses the
    sample. What reaches the driver is
    bounded by the number of languages times the number of possible n-grams.
    """
    spark = labelled.sparkSession
    prepare_python(spark)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    rows = rows.withColumn("copy", F.xxhash64("text"))
    sizes = dict(rows.select("lang", "copy").distinct().groupBy("lang").count().collect())
    if not sizes:
        return LanguageModels({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_texts / n)])[F.col("lang")]
    # few texts serve for both purposes: then a model also judges texts that it has seen
    few = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, n < sample_texts)])[F.col("lang")]
    draw = rows.withColumn("draw", seeded_uniform("language models", "text") / share).where("draw < 1.125")
    draw = written(draw.groupBy("lang", "copy").agg(F.first("text").alias("text"), F.first("draw").alias("draw")), "language-sample")
    counts = _counts(draw.where("draw < 1").select("text", "lang")).toArrow()
    names = counts.column("lang").to_numpy()
    codes, times = counts.column("code").to_numpy().astype(np.uint32), counts.column("count").to_numpy()
    models = LanguageModels({x: KneserNey(codes[names == x], times[names == x]) for x in sizes if (names == x).any()})
    held = draw.where(few | (F.col("draw") >= 1)).select("text", "lang")
    shared = spark.sparkContext.broadcast(models)

    def excess(batches):
        for batch in batches:
            for block, bits, symbols in _scored(batch.column(0), shared.value):
                known = np.flatnonzero(symbols)
                lang = batch.column(1).take(pa.array(block.first + known))
                at = [shared.value.languages.index(x) for x in lang.to_pylist()]
                over = bits[known, at] - SHORT_TEXT_BITS / np.sqrt(symbols[known])
                yield pa.RecordBatch.from_arrays([lang, pa.array(over)], ["lang", "excess"])

    limits = dict(held.mapInArrow(excess, "lang string, excess double").groupBy("lang")
                  .agg(F.percentile("excess", F.lit(CALIBRATION_SHARE))).collect())
    return LanguageModels(models.models, {x: limit + SLACK_BITS for x, limit in limits.items()})


def _scored(texts: pa.Array, models: LanguageModels) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    for block in text_blocks(texts):
        yield block, *models.entropies(block)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id, lang_pred, score, bits, accepted``: the language of the lowest
    cross-entropy, how sure that is (0 to 1), its bits a symbol, and whether the
    text looks like that language at all. A null text, or one without a letter,
    is ``und`` with score 0 and not accepted. No other column is an input.
    """
    prepare_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    docs = docs.select(F.col(id_column).alias("id"), F.when(has_letter(F.col(text_column)), F.col(text_column)).alias("text"))

    def predict(batches):
        models = shared.value
        for batch in batches:
            for block, bits, symbols in _scored(batch.column(1), models):
                n = len(block)
                names, score, least, accepted = np.full(n, UNKNOWN, object), np.zeros(n), np.full(n, np.nan), np.zeros(n, bool)
                known = np.flatnonzero(symbols) if models.languages else symbols[:0]
                if len(known):
                    best = bits[known].argmin(axis=1)
                    least[known] = bits[known].min(axis=1)
                    gap = (bits[known] - least[known, None]) * np.minimum(symbols[known], 64)[:, None]
                    names[known] = np.array(models.languages, object)[best]
                    score[known] = 1 / np.exp2(-gap).sum(axis=1)
                    accepted[known] = least[known] - SHORT_TEXT_BITS / np.sqrt(symbols[known]) <= models.limits[best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(names, pa.string()), pa.array(score),
                     pa.array(least, from_pandas=True), pa.array(accepted)], ["id", "lang_pred", "score", "bits", "accepted"])

    return docs.mapInArrow(predict, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double, "
                                    "bits double, accepted boolean")


def keep_known_languages(docs: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """The documents that look like one of the models' languages, with all their columns.

    Null and empty texts, and others without a letter, are dropped; rows that repeat are treated alike.
    """
    prepare_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    docs, at = docs.where(has_letter(F.col(text_column))), docs.columns.index(text_column)

    def accept(batches):
        for batch in batches:
            keep = [np.zeros(0, bool)]
            for _, bits, symbols in _scored(batch.column(at), shared.value):
                best = bits.argmin(axis=1) if bits.shape[1] else np.zeros(0, int)
                keep.append(bits.min(axis=1) - SHORT_TEXT_BITS / np.sqrt(symbols) <= shared.value.limits[best]
                            if bits.shape[1] else np.zeros(len(bits), bool))
            yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(accept, docs.schema)

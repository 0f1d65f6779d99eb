"""Grading generated recipes against their catalog recipes.

Per-pair scores (BLEU-4, ROUGE-L, METEOR) run in Arrow-batched pandas UDFs
inside the tasks that hold the pairs: each needs counting or a dynamic program
over one pair's tokens, which has no shuffle-free expression in Spark. The
helpers are small; bit-parallel LCS keeps ROUGE-L fast on long ground-truth texts.
Run-level summaries are ordinary aggregates.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import porter
from larder.functions import text as tx
from larder.session import ship_package, spread_for_python

#: Most rows of a synonym table; dictionaries of a whole language have about 200,000.
MAX_SENSES = 1_000_000

_WORD_TOKENS = re.compile(r"\w+|[^\w\s]")
_ROUGE_TOKENS = re.compile(r"[a-z0-9]+")


def word_tokens(text: str) -> list[str]:
    """Lower-cased runs of word characters, plus every other non-space character alone."""
    return _WORD_TOKENS.findall((text or "").lower())


def rouge_tokens(text: str) -> list[str]:
    """``[a-z0-9]+`` runs of the lower-cased text; longer than three letters are stemmed."""
    return [porter.stem(t) if len(t) > 3 else t for t in _ROUGE_TOKENS.findall((text or "").lower())]


def bleu4_score(gen: str, ref: str) -> float:
    """Smoothed sentence BLEU-4 (zero clipped counts become 0.1)."""
    g, r = word_tokens(gen), word_tokens(ref)
    if not g:
        return 0.0
    logs = []
    for n in range(1, 5):
        g_ngrams = Counter(tuple(g[i:i + n]) for i in range(len(g) - n + 1))
        r_ngrams = Counter(tuple(r[i:i + n]) for i in range(len(r) - n + 1))
        clipped = sum(min(c, r_ngrams[k]) for k, c in g_ngrams.items())
        total = max(1, sum(g_ngrams.values()))
        if n == 1 and clipped == 0:
            return 0.0
        logs.append(math.log((clipped if clipped > 0 else 0.1) / total))
    bp = 1.0 if len(g) > len(r) else math.exp(1 - len(r) / len(g))
    return bp * math.exp(sum(logs) / 4)


def lcs_length(a: list, b: list) -> int:
    """Longest common subsequence length, bit-parallel over the shorter side."""
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict = {}
    for i, tok in enumerate(b):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for tok in a:
        u = v & masks.get(tok, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def rouge_l_score(gen: str, ref: str) -> float:
    g, r = rouge_tokens(gen), rouge_tokens(ref)
    if not g or not r:
        return 0.0
    return 2.0 * lcs_length(g, r) / (len(g) + len(r))


def _align(gen_left: list, ref_left: list, keys) -> list:
    """From the last generated token on, match the last unmatched reference token that shares one of its ``keys``."""
    places: dict = {}
    for at, (_, token) in enumerate(ref_left):
        for key in keys(token):
            places.setdefault(key, []).append(at)
    matches, unmatched, taken = [], [], set()
    for position, token in reversed(gen_left):
        last = -1
        for key in keys(token):
            equal = places.get(key, [])
            while equal and equal[-1] in taken:
                equal.pop()
            last = max(last, equal[-1] if equal else -1)
        if last >= 0:
            taken.add(last)
            matches.append((position, ref_left[last][0]))
        else:
            unmatched.append((position, token))
    gen_left[:] = reversed(unmatched)
    ref_left[:] = [token for at, token in enumerate(ref_left) if at not in taken]
    return matches


def meteor_score(gen: str, ref: str, alpha: float = 0.9, beta: float = 3.0, gamma: float = 0.5,
                 senses: dict[str, list] | None = None) -> float:
    """METEOR with exact, then stem matching and a fragmentation penalty.

    With ``senses`` (the meanings of each word), words that are left and share a meaning match too.
    """
    g, r = word_tokens(gen), word_tokens(ref)
    if not g or not r:
        return 0.0
    gen_left, ref_left = list(enumerate(g)), list(enumerate(r))
    matches = _align(gen_left, ref_left, lambda t: (t,))
    matches += _align(gen_left, ref_left, lambda t: (porter.stem(t),))
    if senses:
        matches += _align(gen_left, ref_left, lambda t: senses.get(t, ()))
    m = len(matches)
    if m == 0:
        return 0.0
    matches.sort()
    chunks = 1
    for (g0, r0), (g1, r1) in zip(matches, matches[1:]):
        if not (g1 == g0 + 1 and r1 == r0 + 1):
            chunks += 1
    p, rec = m / len(g), m / len(r)
    f = p * rec / (alpha * p + (1 - alpha) * rec)
    return f * (1 - gamma * (chunks / m) ** beta)


def _pair_udf(fn):
    def score(gen: pd.Series, ref: pd.Series) -> pd.Series:
        return pd.Series([fn(a, b) for a, b in zip(gen, ref)], dtype="float64")

    def apply(gen_col, ref_col):
        return F.pandas_udf(score, "double")(gen_col, ref_col)
    return apply


# Column functions ``(generated, truth) -> score`` backed by Arrow-batched UDFs.
bleu4_udf = _pair_udf(bleu4_score)
rouge_l_udf = _pair_udf(rouge_l_score)
meteor_udf = _pair_udf(meteor_score)


def meteor_with_synonyms(synonyms: DataFrame):
    """A column function like ``meteor_udf`` that also matches synonyms.

    ``synonyms`` has a row ``word, sense`` for each meaning of a word. Every task
    needs all of it, so a table beyond ``MAX_SENSES`` rows is refused.
    """
    rows = synonyms.select(F.lower("word").alias("word"), "sense").dropna().distinct().limit(MAX_SENSES + 1).collect()
    if len(rows) > MAX_SENSES:
        raise ValueError(f"more than {MAX_SENSES} meanings of words")
    senses: dict = {}
    for word, sense in rows:
        senses.setdefault(word, []).append(sense)
    return _pair_udf(partial(meteor_score, senses=senses))


def graded_pairs(generations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Generations paired with their catalog recipe.

    ``graded`` is '' for failed or null text, else the title-enforced text;
    ``truth`` is the newline form of the recipe's marked text; ``raw`` is the
    text before enforcement (null as empty).
    """
    truth = catalog.select("recipe_id", tx.compose_text("Title", "Ingredients", "Instructions", "\n")
                           .alias("truth"))
    graded = F.when(F.col("error").isNotNull() | F.col("text").isNull(), F.lit("")).otherwise(
        tx.enforce_title("text", "image_path", "error"))
    ship_package(generations.sparkSession)
    return generations.join(truth, "recipe_id").select(
        "generation_id", "run_id", "recipe_id", graded.alias("graded"), "truth",
        F.coalesce("text", F.lit("")).alias("raw"))


def pair_scores(pairs: DataFrame, synonyms: DataFrame | None = None) -> DataFrame:
    """BLEU-4, ROUGE-L and METEOR of every pair, and what the run's title F1 and error rate need."""
    meteor = meteor_udf if synonyms is None else meteor_with_synonyms(synonyms)
    ship_package(pairs.sparkSession)
    return spread_for_python(pairs).select(
        "generation_id", "run_id", "recipe_id",
        bleu4_udf("graded", "truth").alias("bleu4"),
        rouge_l_udf("graded", "truth").alias("rouge_l"),
        meteor("graded", "truth").alias("meteor"),
        tx.strip_ws("graded").startswith("TITLE:").cast("int").alias("t"),
        tx.lacks_marker("raw").cast("int").alias("e"))


def score_summary(scores: DataFrame) -> DataFrame:
    """Per run: plain means of the pair scores, title F1 and format error rate."""
    return scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("bleu4").alias("bleu4"),
        F.avg("rouge_l").alias("rouge_l"), F.avg("meteor").alias("meteor"),
        (2.0 * F.sum("t") / (F.count(F.lit(1)) + F.sum("t"))).alias("title_f1"),
        (100.0 * F.avg("e")).alias("error_rate"))


def compare_runs(scores: DataFrame) -> DataFrame:
    """Mean scores of every two runs over the recipes that both were graded on.

    A recipe counts once for a run, with the mean of its generations.
    """
    names = ("bleu4", "rouge_l", "meteor")
    per_recipe = scores.groupBy("run_id", "recipe_id").agg(*[F.avg(m).alias(m) for m in names])
    a, b = (per_recipe.select("recipe_id", F.col("run_id").alias(f"run_{x}"), *[F.col(m).alias(f"{m}_{x}") for m in names])
            for x in "ab")
    return a.join(b, "recipe_id").where("run_a < run_b").groupBy("run_a", "run_b").agg(
        F.count("*").alias("n_recipes"), *[F.avg(f"{m}_{x}").alias(f"{m}_{x}") for m in names for x in "ab"])


def title_presence_f1(pairs: DataFrame) -> DataFrame:
    t = tx.strip_ws("graded").startswith("TITLE:").cast("long")
    return pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(t).alias("n_title")).select(
        "run_id", "n", "n_title",
        (2.0 * F.col("n_title") / (F.col("n") + F.col("n_title"))).alias("title_f1"))


def format_error_rate(generations: DataFrame) -> DataFrame:
    """Per run, the percentage of texts missing any section marker."""
    e = tx.lacks_marker("text").cast("long")
    return generations.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(e).alias("n_errors")).select(
        "run_id", "n", "n_errors", (100.0 * F.col("n_errors") / F.col("n")).alias("error_rate"))


def perplexity(pairs: DataFrame, token_ids: DataFrame, token_logprobs: DataFrame,
               max_tokens: int = 400) -> DataFrame:
    """Per run, the mean over pairs of exp(mean token loss) of the ground truth.

    ``token_ids``: ``(recipe_id, ids)``; ``token_logprobs``: ``(token_id,
    logprob)`` from the scoring model. Only the first ``max_tokens`` tokens
    count; pairs without tokens are left out of the mean.
    """
    ids = token_ids.select("recipe_id", F.posexplode(F.slice("ids", 1, max_tokens)).alias("pos", "token_id"))
    losses = (ids.join(F.broadcast(token_logprobs), "token_id")
              .groupBy("recipe_id").agg((-F.avg("logprob")).alias("loss")))
    per_pair = pairs.select("generation_id", "run_id", "recipe_id").join(losses, "recipe_id")
    return per_pair.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.exp("loss")).alias("perplexity"))

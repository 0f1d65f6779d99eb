"""A text model that reads the preceding words: smoothed counts of which word follows which.

The model is a table of counts, so it is fitted, saved and applied with joins and
grows with the texts it learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators.ingredients import broadcast_if_small
from larder.operators.models import MAX_BROADCAST_VOCABULARY, UNKNOWN_TOKEN_ID
from larder.session import checkpointed

#: Words before a predicted one that the model reads.
CONTEXT_WORDS = 2


def token_ids(docs: DataFrame, key: str, text, vocabulary: DataFrame) -> DataFrame:
    """``key, tokens``: every word's id in order. Words repeated in the vocabulary have their lowest id, others 2."""
    words = F.filter(F.split(tx.col_of(text), tx.WS + "+", -1), lambda word: word != F.lit(""))
    known = vocabulary.groupBy("token").agg(F.min("token_id").alias("token_id"))
    placed = docs.select(key, F.posexplode_outer(words).alias("at", "token")).join(
        broadcast_if_small(known, MAX_BROADCAST_VOCABULARY), "token", "left")
    token = F.struct("at", F.coalesce("token_id", F.lit(UNKNOWN_TOKEN_ID)).cast("int").alias("id"))
    return placed.groupBy(key).agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), token))).alias("_tokens")).select(
        key, F.col("_tokens.id").alias("tokens"))


def _before(at: Column, words: int) -> Column:
    """The tokens on the ``words`` places before ``at``, as far as there are any."""
    return F.array_compact(F.array(*[F.get("tokens", at - back) for back in range(words, 0, -1)]).cast("array<int>"))


def _follows(docs: DataFrame, context_words: int) -> DataFrame:
    """``context, token`` for each token behind each number of tokens up to ``context_words``."""
    steps = F.transform("tokens", lambda token, at: F.array(*[
        F.when(at >= n, F.struct(_before(at, n).alias("context"), token.alias("token"))) for n in range(context_words + 1)]))
    return docs.select(F.explode(F.array_compact(F.flatten(steps))).alias("step")).select("step.*")


def fit_text_model(docs: DataFrame, context_words: int = CONTEXT_WORDS) -> DataFrame:
    """``context, token, count, total``: how often a token follows up to ``context_words`` others, and how often any does."""
    counts = _follows(docs, context_words).groupBy("context", "token").count()
    return counts.join(counts.groupBy("context").agg(F.sum("count").alias("total")), "context")


def perplexities(docs: DataFrame, model: DataFrame, key: str, vocabulary_size: int, max_tokens: int = 400,
                 context_words: int = CONTEXT_WORDS) -> DataFrame:
    """``key, n_tokens, perplexity`` of each text's first ``max_tokens`` under a saved model.

    Every token but the first is predicted from those before it. Each level mixes
    its counts with the probability from one word less; the last is uniform. A
    text without a second token has a null perplexity.
    """
    cut = docs.select(key, F.slice("tokens", 1, max_tokens).alias("tokens"))
    # each token with its longest context, equal ones of a text together
    steps = F.transform("tokens", lambda token, at: F.struct(_before(at, context_words).alias("context"), token.alias("token")))
    places = cut.select(key, F.explode(F.slice(steps, 2, max_tokens)).alias("step")).groupBy(key, "step.context", "step.token").count()
    asked = checkpointed(places.select("context", "token").distinct())
    totals = broadcast_if_small(model.select("context", "total").distinct().withColumnsRenamed({"context": "_context", "total": "_total"}))
    counts = model.select(F.col("context").alias("_context"), F.col("token").alias("_token"), F.col("count").alias("_count"))
    found = asked.withColumn("p", F.lit(1.0 / vocabulary_size))
    for words in range(context_words + 1):
        size = F.least(F.lit(words), F.size("context"))
        near = F.slice("context", F.size("context") - size + 1, size)
        found = (found.withColumn("near", near).join(totals, F.col("near") == F.col("_context"), "left").drop("_context")
                 .join(counts, (F.col("near") == F.col("_context")) & (F.col("token") == F.col("_token")), "left").drop("_context", "_token")
                 .withColumn("p", F.when(F.size("context") < words, F.col("p")).otherwise(
                     (F.coalesce("_count", F.lit(0)) + F.col("p")) / (F.coalesce("_total", F.lit(0)) + 1)))
                 .drop("near", "_count", "_total"))
    scored = places.join(broadcast_if_small(checkpointed(found)), ["context", "token"]).groupBy(key).agg(
        F.sum("count").cast("int").alias("n_tokens"), F.exp(F.sum(-F.log("p") * F.col("count")) / F.sum("count")).alias("perplexity"))
    return docs.select(key).join(scored, key, "left").select(key, F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "perplexity")

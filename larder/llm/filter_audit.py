"""What each filter of a chain removes, alone and beside the others, in every order.

Documents that fail the same filters are counted together. Removal is a game:
what a coalition of filters is worth is the number of documents that fail at
least one of them. The game's potential (Hart and Mas-Colell) is computed
coalition by coalition from the smaller ones, and a filter's Shapley value is what
the potential of all filters loses without it. A filter's step in a given order is
the difference between two coalitions.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import free_name, maybe_broadcast, written

WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT, SYMBOLS = 50, 65, 5, "#$%&*|"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def text_failures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by four flags: few words, repetitive, many capitals, symbols. Null is an empty text."""
    text, words = free_name(docs, "whole"), free_name(docs, "words")
    docs = docs.withColumn(text, F.coalesce(text_column, F.lit(""))).drop(text_column).withColumn(words, _words(F.col(text)))
    length = F.char_length(text)
    capitals = length - F.char_length(F.translate(text, ascii_uppercase, ""))
    return docs.withColumns({
        "few_words": F.size(words) < MIN_WORDS,
        "repetitive": 100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * F.size(words),
        "many_capitals": 100 * capitals > CAPITALS_PERCENT * length,
        "symbols": F.col(text).rlike(f"[{SYMBOLS}]")}).drop(text, words)


def flag_repeats(rows: DataFrame, id_column: str, digest_column: str, flag: str = "repeats") -> DataFrame:
    """Written ``rows`` with ``flag``: whether a row with a smaller id has the same digest. Rows without an id are never flagged."""
    copies = rows.groupBy(digest_column).agg(F.min(id_column).alias("first_id"), F.count("*").alias("copies"))
    copies = maybe_broadcast(written(copies.where("copies > 1").select(F.col(digest_column).alias("copied"), "first_id"), "copies"))
    found = rows.join(copies, F.col(digest_column) == F.col("copied"), "left")
    return found.withColumn(flag, F.coalesce(F.col(id_column) > F.col("first_id"), F.lit(False))).drop("copied", "first_id")


def audit_filters(rows: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """Say for every part, order of the filters and step what the step does to the part's documents.

    ``filters`` maps one-letter names to whether a document fails, ``marks`` maps
    column names to whether a document is of a kind whose loss counts; null is
    false. Returns ``part, filter_order, step, kept, removed, redundant,
    unique_fails``, one column for each mark with its documents removed in this
    step, and ``shapley``: what the filter removes in all orders together. A null
    part counts as an empty name. A table of no rows has no parts.

    Rows meet in counts of one small row for each part and set of failed filters.
    """
    spark, names, everyone = rows.sparkSession, list(filters), (1 << len(filters)) - 1
    bits = {name: 1 << i for i, name in enumerate(names)}
    fails = sum((F.when(failed, bits[name]).otherwise(0) for name, failed in filters.items()), F.lit(0))
    counts = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), fails.alias("fails"),
                         *[F.when(marked, 1).otherwise(0).alias(name) for name, marked in marks.items()])
    values = ["documents", *marks]
    counts = counts.groupBy("part", "fails").agg(F.count("*").alias("documents"), *[F.sum(name).alias(name) for name in marks])

    lost = F.col("fails").bitwiseAND(F.col("coalition")) > 0
    games = (counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition")
             .agg(F.sum("documents").alias("all"), *[F.sum(F.when(lost, F.col(v)).otherwise(0)).alias(v) for v in values])
             .groupBy("part").agg(F.first("all").alias("all"), F.sort_array(F.collect_list(F.struct("coalition", *values))).alias("game")))

    orders = factorial(len(names))  # potentials are kept this many times as large: then they are whole numbers

    def potential(smaller: Column, coalition: Column) -> Column:
        size = F.bit_count(coalition)
        without = [F.when(coalition.bitwiseAND(F.lit(b)) > 0, F.get(smaller, coalition - b)).otherwise(0) for b in bits.values()]
        worth = orders * F.get(F.col("game"), coalition)["documents"]
        return F.concat(smaller, F.array((sum(without, worth) / size).cast("long")))

    potentials = F.aggregate(F.sequence(F.lit(1), F.lit(everyone)), F.array(F.lit(0).cast("long")), potential)

    steps = [("".join(order), i + 1, bits[name], sum(bits[x] for x in order[:i]))
             for order in permutations(names) for i, name in enumerate(order)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, bit int, before int")

    def worth_of(coalition: Column, value: str = "documents") -> Column:
        return F.get(F.col("game"), coalition)[value]

    before, bit = F.col("before"), F.col("bit")
    removed = {v: worth_of(before + bit, v) - worth_of(before, v) for v in values}
    return (games.withColumn("potentials", potentials)
            .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
            .withColumn("bit", F.explode(F.lit(list(bits.values())))).where(before.bitwiseAND(bit) == 0)
            .select("part", "before", "bit", (F.col("all") - worth_of(before + bit)).alias("kept"), removed["documents"].alias("removed"),
                    (worth_of(bit) - removed["documents"]).alias("redundant"),
                    (worth_of(F.lit(everyone)) - worth_of(everyone - bit)).alias("unique_fails"), *[removed[v].alias(v) for v in marks],
                    (F.get("potentials", F.lit(everyone)) - F.get("potentials", everyone - bit)).alias("shapley"))
            .join(F.broadcast(steps), ["before", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley"))

"""Exact-size seeded samples, splits, per-epoch batches and evaluation picks.

Sizes are exact (``floor(fraction x n)`` and friends), so they need exact
positions in a seeded pseudo-random order; those come from
:mod:`larder.operators.ranking`, which never gathers the table into one task
and, for plain samples and splits, never sorts the whole table either.
The order is a hash of a seed label and the recipe id, so it does not depend
on partitioning and a different seed label gives an independent draw.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.hashing import seeded_hash
from larder.operators.ranking import with_cutoff_flags, with_group_hash_position, with_order_cutoff


def _hash_order(df: DataFrame, seed: str, *key_cols: str) -> DataFrame:
    return df.withColumn("_h", seeded_hash(seed, *key_cols))


def sample_exact(df: DataFrame, fraction: float, seed: str = "sample", key: str = "recipe_id",
                 rounding: str = "floor") -> DataFrame:
    """Exactly ``floor(fraction x n)`` rows (or ``round``, halves to even), seeded.

    ``key`` must be unique.
    """
    def size(n):
        return [math.floor(n * fraction) if rounding == "floor" else round(n * fraction)]
    flagged, _ = with_cutoff_flags(_hash_order(df, seed, key), "_h", key, size)
    return flagged.where(F.col("_below_0")).drop("_h", "_below_0")


def split_random(df: DataFrame, train_fraction: float = 0.9, seed: str = "split",
                 key: str = "recipe_id") -> DataFrame:
    """Seeded random split with exactly ``floor(train_fraction x n)`` training rows."""
    flagged, _ = with_cutoff_flags(_hash_order(df, seed, key), "_h", key,
                                   lambda n: [math.floor(n * train_fraction)])
    return flagged.withColumn("split", F.when(F.col("_below_0"), "train").otherwise("val")).drop(
        "_h", "_below_0")


def split_ordered(df: DataFrame, train_fraction: float = 0.8, order_col: str = "recipe_id") -> DataFrame:
    """The first ``floor(train_fraction x n)`` rows by ``order_col`` (numeric, unique) train."""
    flagged = with_order_cutoff(df, order_col, lambda n: math.floor(n * train_fraction), "_below")
    return flagged.withColumn("split", F.when(F.col("_below"), "train").otherwise("val")).drop("_below")


def split_stratified(df: DataFrame, label_col: str, val_fraction: float = 0.2,
                     seed: str = "stratify", key: str = "recipe_id") -> DataFrame:
    """Per label with ``c`` rows, exactly ``floor(val_fraction x c + 0.5)`` are 'val'.

    Labels must not be null. A hot label is spread over many tasks by the
    hash buckets behind the positions.
    """
    positioned = with_group_hash_position(_hash_order(df, seed, key), [label_col], "_h", key, "_pos", "_size")
    n_val = F.floor(F.lit(val_fraction) * F.col("_size") + F.lit(0.5))
    return positioned.withColumn(
        "split", F.when(F.col("_pos") < n_val, "val").otherwise("train")).drop("_h", "_pos", "_size")


def assign_batches(df: DataFrame, epochs: int = 20, batch_size: int = 16,
                   seed: str = "batches", key: str = "recipe_id") -> DataFrame:
    """Per epoch, a fresh seeded order cut into batches of ``batch_size``.

    Returns ``(epoch, key, batch, slot)``; the last batch of an epoch may be short.
    """
    per_epoch = df.select(key, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    positioned = with_group_hash_position(_hash_order(per_epoch, seed, "epoch", key), ["epoch"], "_h", key,
                                          "_pos", "_size")
    return positioned.select(
        F.col("epoch").cast("int"), key,
        F.floor(F.col("_pos") / batch_size).cast("int").alias("batch"),
        F.pmod(F.col("_pos"), F.lit(batch_size)).cast("int").alias("slot"))


# Title keywords used to pick evaluation photos, in priority order.
PICK_KEYWORDS = ["turkey", "pork", "shrimp", "chicken", "beef", "salad", "soup", "pasta",
                 "dessert", "bread"]


def _top_up(eligible: DataFrame, picked: DataFrame, exclude_col: str, need: int, seed: str,
            columns: list[str], key: str = "recipe_id") -> DataFrame:
    """``need`` seeded draws whose ``exclude_col`` value is not yet picked.

    Draws sharing one value count once (the earliest draw), as each addition
    excludes its value from the later ones. Only a bounded top-k of the
    draws is ever sorted: the first ``k`` draws are taken per task and merged,
    and ``k`` grows only when repeated values leave too few distinct ones.
    """
    if need <= 0:
        return eligible.limit(0).select(*columns, F.lit(0).cast("long").alias("_order"))
    taken = [r[0] for r in picked.select(exclude_col).collect()]
    rest = eligible.where(~F.col(exclude_col).isin(taken)) if taken else eligible
    drawn = rest.withColumn("_h", seeded_hash(seed, key))
    first_per_value = Window.partitionBy(exclude_col).orderBy("_h", key)
    k = need
    while True:
        head = drawn.orderBy("_h", key).limit(k)
        distinct = head.withColumn("_r", F.row_number().over(first_per_value)).where("_r = 1")
        if distinct.count() >= need or head.count() < k:
            return (distinct.orderBy("_h", key).limit(need)
                    .select(*columns, F.col("_h").alias("_order")))
        k *= 4


def pick_by_keyword(eligible: DataFrame, n: int = 10, keywords: list[str] = PICK_KEYWORDS,
                    seed: str = "pick-keyword") -> DataFrame:
    """One seeded recipe per title keyword, topped up with other photos to ``n``.

    ``eligible``: ``(recipe_id, image_path, Title)`` of recipes with a photo.
    """
    cols = ["recipe_id", "image_path", "Title"]
    total = eligible.limit(n).count()
    if total < n:
        return eligible.select(
            F.row_number().over(Window.orderBy("recipe_id")).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("keyword"), *cols)
    kw = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(w).alias("word")) for i, w in enumerate(keywords)])
    hits = eligible.select(*cols, F.explode(F.filter(
        kw, lambda e: F.instr(F.lower(F.col("Title")), e["word"]) > 0)).alias("kw"))
    per_kw = hits.groupBy("kw").agg(
        F.min_by(F.struct(*cols), seeded_hash(seed, F.col("kw.word"), "recipe_id")).alias("r"))
    picked = per_kw.select(F.col("kw.k").alias("_k"), F.col("kw.word").alias("keyword"),
                           *[F.col(f"r.{c}").alias(c) for c in cols]).orderBy("_k").limit(n)
    n_picked = picked.count()
    extra = _top_up(eligible, picked, "image_path", n - n_picked, seed + ":top-up", cols)
    rows = picked.select(F.lit(0).alias("_part"), F.col("_k").cast("long").alias("_order"),
                         "keyword", *cols).unionByName(
        extra.select(F.lit(1).alias("_part"), "_order", F.lit(None).cast("string").alias("keyword"), *cols))
    w = Window.orderBy("_part", "_order")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "keyword", *cols).where(
        F.col("rank") <= n)


def pick_by_name(eligible: DataFrame, n: int = 10, patterns: list[str] = PICK_KEYWORDS,
                 seed: str = "pick-name") -> DataFrame:
    """First recipe (lowest id) whose image name matches each pattern, topped
    up with seeded draws of other image names.

    ``eligible``: ``(recipe_id, Image_Name, image_path)``. Patterns are
    case-sensitive regular expressions searched anywhere in the name.
    """
    cols = ["recipe_id", "Image_Name", "image_path"]
    hit_list = F.filter(F.array(*[
        F.when(F.col("Image_Name").rlike(p), F.struct(F.lit(i).alias("k"), F.lit(p).alias("pattern")))
        for i, p in enumerate(patterns)]), lambda e: e.isNotNull())
    hits = eligible.select(*cols, F.explode(hit_list).alias("p"))
    per_pattern = hits.groupBy("p").agg(F.min_by(F.struct(*cols), "recipe_id").alias("r"))
    picked = per_pattern.select(F.col("p.k").alias("_k"), F.col("p.pattern").alias("pattern"),
                                *[F.col(f"r.{c}").alias(c) for c in cols]).orderBy("_k").limit(n)
    n_picked = picked.count()
    extra = _top_up(eligible, picked, "Image_Name", n - n_picked, seed, cols)
    rows = picked.select(F.lit(0).alias("_part"), F.col("_k").cast("long").alias("_order"),
                         "pattern", *cols).unionByName(
        extra.select(F.lit(1).alias("_part"), "_order", F.lit(None).cast("string").alias("pattern"), *cols))
    w = Window.orderBy("_part", "_order")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "pattern", "recipe_id", "image_path").where(
        F.col("rank") <= n)

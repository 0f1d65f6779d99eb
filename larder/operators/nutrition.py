"""Meal plans: macro totals, weighted gap scores and a seeded random search.

The search draws every attempt's recipes as column arithmetic: Floyd's
algorithm picks k distinct row numbers from k seeded hashes, so there is no
self-join of the catalog and no Python loop. Attempts are joined to the
numbered catalog (broadcast when its exact row count is small), summed per
attempt, and the winner is chosen per request with a ranked window (partial
top-1 before the exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.hashing import seeded_int
from larder.operators.ranking import with_hash_position, with_order_position

MACROS = ["calories", "protein", "carbs", "fat"]
CATALOG_MACROS = {"calories": "Calories", "protein": "Protein", "carbs": "Carbs", "fat": "Fat"}
# Weight of each macro's percentage gap in a plan's score.
MACRO_WEIGHTS = {"calories": 3, "protein": 2, "carbs": 1, "fat": 1}
NUTRITION_SOURCE = "recipes_nutrition.csv"
MAX_INLINE_REQUESTS = 10_000


def nutrition_rows(catalog: DataFrame, source: str = NUTRITION_SOURCE) -> DataFrame:
    """Catalog rows of the nutrition export, macros with null and NaN as 0."""
    def zero_missing(c):
        return F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c))
    return catalog.where(F.col("source_file") == source).select(
        "recipe_id", *[zero_missing(CATALOG_MACROS[m]).alias(m) for m in MACROS])


def gap(total, target) -> F.Column:
    """|total - target| / max(1, target) x 100."""
    return F.abs(total - target) / F.greatest(F.lit(1), target).cast("double") * 100.0


def plan_score(prefix_total: str = "", prefix_target: str = "t_") -> F.Column:
    score = None
    for m in MACROS:
        term = F.lit(float(MACRO_WEIGHTS[m])) * gap(F.col(prefix_total + m), F.col(prefix_target + m))
        score = term if score is None else score + term
    return score


def request_targets(requests: DataFrame) -> DataFrame:
    """Request targets with null counted as 0, as ``t_<macro>`` int columns."""
    return requests.select("request_id", *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias("t_" + m)
                                           for m in MACROS])


def pair_with_requests(plans: DataFrame, targets: DataFrame, max_inline: int = MAX_INLINE_REQUESTS) -> DataFrame:
    """Every plan with every request target (the result is that product).

    Up to ``max_inline`` requests are attached to each plan row as one small
    array (a scalar subquery) and exploded. More requests are spread over
    ``ceil(n / max_inline)`` hash buckets; each plan is repeated once per bucket
    and equi-joined on it, so every pair is made exactly once and the work is
    partitioned instead of broadcast.
    """
    n = targets.limit(max_inline + 1).count()
    if n <= max_inline:
        inline = targets.agg(F.collect_list(F.struct(*targets.columns))).scalar()
        return plans.withColumn("_r", inline).select("*", F.explode("_r").alias("r")).select(
            *plans.columns, "r.*")
    n = targets.count()
    buckets = -(-n // max_inline)
    keyed = targets.withColumn("_b", F.pmod(F.xxhash64("request_id"), F.lit(buckets)))
    spread = plans.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    return spread.join(keyed, "_b").drop("_b")


def score_meal_plans(catalog: DataFrame, requests: DataFrame, plan_size: int = 4) -> DataFrame:
    """Consecutive groups of ``plan_size`` nutrition rows (by recipe_id) scored
    against every request."""
    rows = nutrition_rows(catalog)
    positioned = with_order_position(rows, "recipe_id")
    plans = positioned.groupBy((F.floor(F.col("pos") / plan_size) + 1).cast("int").alias("plan")).agg(
        F.count(F.lit(1)).cast("int").alias("n_recipes"), *[F.sum(m).alias(m) for m in MACROS])
    paired = pair_with_requests(plans, request_targets(requests))
    return paired.select("request_id", "plan", "n_recipes", *MACROS, plan_score().alias("score"))


def draw_plans(requests: DataFrame, n_rows: int, attempts: int, seed: str,
               min_size: int = 3, max_size: int = 5) -> DataFrame:
    """``(request_id, attempt, idx)``: distinct row numbers drawn per attempt.

    Each attempt draws its size k in ``min_size .. max_size`` (at most
    ``n_rows``), then k distinct numbers below ``n_rows`` with Floyd's
    algorithm: for j = n-k .. n-1 take t = h(j) mod (j + 1), or j itself when t
    is already chosen. The at most ``max_size`` steps are unrolled into scalar
    columns compared by equality, so the draw compiles to compact generated
    code; steps beyond k are cut off by the final slice.
    """
    n = F.lit(n_rows).cast("long")
    k = F.least(F.lit(min_size) + seeded_int(seed + ":size", max_size - min_size + 1,
                                             "request_id", "attempt"), n)
    tries = (requests.select("request_id", F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("attempt"))
             .withColumn("_k", k))
    picks = []
    for step in range(max_size):
        j = n - F.col("_k") + F.lit(step)
        t = seeded_int(seed + ":pick", j + 1, "request_id", "attempt", j)
        taken = F.lit(False)
        for earlier in picks:
            taken = taken | (F.col(earlier) == t)
        name = f"_p{step}"
        tries = tries.withColumn(name, F.when(taken, j).otherwise(t))
        picks.append(name)
    chosen = F.slice(F.array(*[F.col(p) for p in picks]), 1, F.col("_k").cast("int"))
    return tries.select("request_id", "attempt", F.explode(chosen).alias("idx"))


# Catalogs up to this many nutrition rows are broadcast to the drawn plans.
BROADCAST_MAX_CATALOG_ROWS = 2_000_000


def search_meal_plans(catalog: DataFrame, requests: DataFrame, attempts: int = 5000,
                      seed: str = "meal-plan", good_enough: float = 10.0) -> DataFrame:
    """Winning plan per request: the earliest attempt scoring under
    ``good_enough``, else the earliest lowest score."""
    rows = nutrition_rows(catalog).withColumn("_h", F.xxhash64(F.lit(seed), "recipe_id"))
    numbered, n = with_hash_position(rows, "_h", "recipe_id", "idx")
    targets = request_targets(requests)
    if n == 0:
        return targets.limit(0).select(
            "request_id", F.lit(0).alias("attempt"), F.array().cast("array<bigint>").alias("recipe_ids"),
            *[F.lit(0.0).alias(m) for m in MACROS], F.lit(0.0).alias("score"),
            *[F.col("t_" + m) for m in MACROS])
    drawn = draw_plans(targets.select("request_id"), n, attempts, seed)
    lookup = numbered.select("idx", "recipe_id", *MACROS)
    lookup = F.broadcast(lookup) if n <= BROADCAST_MAX_CATALOG_ROWS else lookup.hint("shuffle_hash")
    totals = (drawn.join(lookup, "idx")
              .groupBy("request_id", "attempt").agg(
                  F.array_sort(F.collect_list("recipe_id")).alias("recipe_ids"),
                  *[F.sum(m).alias(m) for m in MACROS]))
    return winning_plans(totals.join(targets, "request_id").withColumn("score", plan_score()), good_enough)


def winning_plans(scored: DataFrame, good_enough: float = 10.0) -> DataFrame:
    """Of each request's scored attempts, the earliest under ``good_enough``, else the earliest with the lowest score."""
    order = Window.partitionBy("request_id").orderBy(
        (F.col("score") >= good_enough),
        F.when(F.col("score") < good_enough, F.lit(0.0)).otherwise(F.col("score")),
        "attempt")
    return scored.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")


def plan_vs_target(plans: DataFrame) -> DataFrame:
    """One row per request and macro: totals, differences and percentages,
    truncated toward zero."""
    per_macro = plans.select(
        "request_id", "attempt", "recipe_ids", "score",
        F.explode(F.array(*[F.struct(F.lit(m).alias("macro"), F.col(m).alias("total"),
                                     F.col("t_" + m).alias("target")) for m in MACROS])).alias("m"))
    total = F.col("m.total")
    target = F.col("m.target")
    return per_macro.select(
        "request_id", F.col("m.macro").alias("macro"), F.col("attempt").cast("int"),
        F.col("recipe_ids").cast("array<bigint>"), "score",
        total.cast("long").alias("total"), target.cast("int").alias("target"),
        (total - target).cast("long").alias("diff"),
        gap(total, target).cast("long").alias("pct"),
        F.when(total > target, "over").otherwise("under").alias("direction"))

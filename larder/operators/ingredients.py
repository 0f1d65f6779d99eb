"""Ingredient analytics: frequencies, pantry checks and matches, similarity.

Plans are written so the catalog side is never shuffled whole:

* Frequencies de-duplicate items inside each recipe's array (no shuffle), then
  aggregate per item with map-side partial aggregation, so a hot item such as
  "salt" costs one partial row per task.
* Pantry matching reduces the catalog to the sets of accepted items that its
  recipes hold before requests meet it.
* Similarity starts from each request's rarest items, and skips recipes whose
  best possible score is too low; a pair is scored where the recipe is read.
* Top-k per request is a ranked window with a ``rank <= k`` filter, which Spark
  plans as a partial ``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.session import checkpointed

# Largest request table broadcast to every task; larger ones are shuffled.
BROADCAST_MAX_ROWS = 100_000
# Recipes with a request's rarest items that set its score to beat, at least.
FIRST_RECIPES = 100


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def parsed_ingredients(catalog: DataFrame) -> DataFrame:
    """``(recipe_id, ingredients)`` with the parsed base-ingredient list."""
    return catalog.select("recipe_id", tx.parse_ingredients("Ingredients").alias("ingredients"))


def ingredient_frequencies(parsed: DataFrame) -> DataFrame:
    """Per item: occurrences, recipes holding it and where it was first seen."""
    per_recipe = parsed.select(
        "recipe_id",
        F.posexplode(F.transform(
            F.array_distinct("ingredients"),
            lambda d: F.struct(d.alias("item"),
                               F.size(F.filter("ingredients", lambda x: x == d)).alias("n")),
        )).alias("pos", "e"))
    return per_recipe.groupBy(F.col("e.item").alias("ingredient")).agg(
        F.sum("e.n").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_recipes"),
        F.min("recipe_id").alias("first_recipe"),
        F.min_by("pos", "recipe_id").alias("first_pos"))


def top_ingredients(parsed: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most frequent items, ranked by occurrences then first sighting."""
    top = (ingredient_frequencies(parsed)
           .orderBy(F.desc("n_occurrences"), "first_recipe", "first_pos")
           .limit(k))
    w = Window.orderBy(F.desc("n_occurrences"), "first_recipe", "first_pos")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ingredient",
                      F.col("n_occurrences").cast("long"), F.col("n_recipes").cast("long"))


def approx_top_ingredients(parsed: DataFrame, k: int = 25, max_items_tracked: int = 10_000) -> DataFrame:
    """Estimated top ``k`` items from one pass with a bounded frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items_tracked`` counters per task and
    merges them; the count error is a small fraction of all parsed items.
    """
    items = parsed.select(F.explode("ingredients").alias("ingredient"))
    sketch = items.agg(F.expr(
        f"approx_top_k(ingredient, {int(k)}, {int(max_items_tracked)})").alias("top"))
    ranked = sketch.select(F.posexplode("top").alias("p", "t"))
    return ranked.select((F.col("p") + 1).cast("int").alias("rank"),
                         F.col("t.item").alias("ingredient"),
                         F.col("t.count").cast("long").alias("n_occurrences"))


def normalized_request_items(requests: DataFrame, items_col: str = "ingredients") -> DataFrame:
    """Request items trimmed and lower-cased, nulls dropped, first-seen order."""
    cleaned = F.array_distinct(F.filter(
        F.transform(F.col(items_col), lambda x: F.lower(tx.strip_ws(x))),
        lambda x: x.isNotNull()))
    return requests.withColumn("items", F.coalesce(cleaned, F.array().cast("array<string>")))


def validate_pantries(requests: DataFrame, top: DataFrame, size: int = 4) -> DataFrame:
    """Accept requests of exactly ``size`` distinct items, all in the top list."""
    allowed = top.agg(F.collect_list("ingredient")).scalar()
    norm = normalized_request_items(requests).withColumn("_allowed", allowed)
    rejected = F.array_sort(F.filter("items", lambda x: ~F.array_contains(F.col("_allowed"), x)))
    return norm.select(
        "request_id",
        ((F.size("items") == size) & (F.size(rejected) == 0)).alias("accepted"),
        "items", rejected.alias("rejected"))


def match_pantries(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best recipe per accepted request: most matches, fewest missing, lowest id.

    Recipes that hold the same accepted items differ, for any request, only in
    their number of items and their id. So one aggregate keeps the least of each
    such set, and requests meet these sets instead of the recipes.
    Returns ``(request_id, recipe_id, matches, n_missing)`` for requests with
    a match.
    """
    accepted = validated.where("accepted").select("request_id", F.array_sort("items").alias("pantry"))
    pantries = accepted.select("pantry").distinct().select("pantry", F.explode("pantry").alias("item"))
    wanted = pantries.agg(F.collect_set("item")).scalar()
    held = catalog.select("recipe_id", F.array_distinct(tx.parse_ingredients("Ingredients")).alias("_ri")).select(
        F.size("_ri").alias("n_items"), "recipe_id", F.sort_array(F.array_intersect("_ri", wanted)).alias("held"))
    sets = held.where(F.size("held") > 0).groupBy("held").agg(F.min(F.struct("n_items", "recipe_id")).alias("least"))
    # Accepted pantries are combinations of the few top ingredients, so they always fit a broadcast.
    met = sets.withColumn("item", F.explode("held")).join(F.broadcast(pantries), "item")
    shared = F.array_intersect("held", "pantry")
    best = met.where(F.col("item") == shared[0]).groupBy("pantry").agg(F.min(F.struct(
        (-F.size(shared)).alias("order"), (F.col("least.n_items") - F.size(shared)).alias("n_missing"),
        F.col("least.recipe_id").alias("recipe_id"))).alias("b"))
    return accepted.join(best, "pantry").select(
        "request_id", "b.recipe_id", (-F.col("b.order")).alias("matches"), "b.n_missing")


def pantry_suggestions(requests: DataFrame, catalog: DataFrame, top: DataFrame) -> DataFrame:
    """Validation, best match and the sorted missing set for every request."""
    validated = checkpointed(validate_pantries(requests, top))
    best = match_pantries(validated, catalog)
    chosen = best.join(
        catalog.select("recipe_id", "Title",
                       F.array_distinct(tx.parse_ingredients("Ingredients")).alias("_ri")),
        "recipe_id")
    out = validated.join(chosen, "request_id", "left")
    missing = F.array_sort(F.array_except("_ri", "items"))
    return out.select(
        "request_id", F.col("accepted").alias("valid"), "recipe_id", "Title", "matches",
        F.when(F.col("recipe_id").isNotNull(), missing).alias("missing"))


def shopping_lists(suggestions: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each suggested recipe's parsed items in order, flagged owned or to buy."""
    chosen = suggestions.where(F.col("recipe_id").isNotNull()).select("request_id", "recipe_id")
    norm = normalized_request_items(requests).select("request_id", "items")
    lists = parsed_ingredients(catalog)
    joined = chosen.join(norm, "request_id").join(lists, "recipe_id")
    exploded = joined.select("request_id", "recipe_id", "items",
                             F.posexplode("ingredients").alias("pos", "ingredient"))
    return exploded.select("request_id", "recipe_id", F.col("pos").cast("int"), "ingredient",
                           F.array_contains("items", F.col("ingredient")).alias("owned"))


def jaccard(a, b):
    """|A intersect B| / |A union B| of two distinct-item arrays; 0 if either is empty."""
    a, b = tx.col_of(a), tx.col_of(b)
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(
        inter.cast("double") / union.cast("double"))


def _lowest_pool(candidates: DataFrame, size: int, exclusion_key: str | None) -> DataFrame:
    """The few lowest-id candidates needed to fill lists with zero-score rows.

    Without an exclusion key, the ``size`` lowest ids. With one (candidates
    sharing the target's key are not eligible), the ``size`` lowest ids of every
    key, then the ``2 * size`` lowest of those: any request's ``size`` lowest
    eligible ids are always among them.
    """
    if exclusion_key is None:
        return candidates.orderBy("recipe_id").limit(size)
    w = Window.partitionBy(exclusion_key).orderBy("recipe_id")
    per_key = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size).drop("_r")
    return per_key.orderBy("recipe_id").limit(2 * size)


def rarest_first(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``request_id, item, place, behind, earlier`` for each wanted item that a candidate has, the least frequent first.

    ``behind`` is how many of the request's items, this one included, are as
    frequent or more; ``earlier`` is how many candidates the rarer ones have.
    """
    wanted = targets.select("request_id", F.explode("target_items").alias("item"))
    names = broadcast_if_small(wanted.select("item").distinct())
    frequency = candidates.select(F.explode("items").alias("item")).join(names, "item", "left_semi").groupBy("item").count()
    order = Window.partitionBy("request_id").orderBy("count", "item")
    placed = wanted.join(frequency, "item").withColumns({
        "place": F.row_number().over(order) - 1,
        "behind": F.count("*").over(Window.partitionBy("request_id")),
        "earlier": F.coalesce(F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    return placed.select("request_id", "item", "place", (F.col("behind") - F.col("place")).alias("behind"), "earlier")


def compared_pairs(targets: DataFrame, wanted: DataFrame, candidates: DataFrame, exclusion_key: str | None = None) -> DataFrame:
    """``request_id, recipe_id, Title, score`` of each pair that shares one of the ``wanted`` items and may reach ``least``.

    A pair is scored once, at the rarest wanted item that it shares: from there on
    at most ``behind`` items can be shared, which bounds the score.
    """
    key_cols = [F.col(exclusion_key).alias("_tkey")] if exclusion_key else []
    ordered = wanted.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("place", "item"))).alias("_order"))
    requests = targets.select("request_id", "target_items", *key_cols).join(ordered.select("request_id", F.col("_order.item").alias("_order")), "request_id")
    pairs = candidates.withColumn("item", F.explode("items")).join(broadcast_if_small(wanted.join(requests, "request_id")), "item")
    shared = F.least("behind", F.size("items"))
    pairs = pairs.where(shared / (F.size("target_items") + F.size("items") - shared) >= F.col("least") - 1e-9)
    pairs = pairs.where(F.col("item") == F.array_intersect("_order", "items")[0])
    if exclusion_key:
        pairs = pairs.where(F.col(exclusion_key) != F.col("_tkey"))
    return pairs.select("request_id", "recipe_id", "Title", jaccard("target_items", "items").alias("score"))


def items_to_search(targets: DataFrame, candidates: DataFrame, k: int, exclusion_key: str | None = None) -> DataFrame:
    """The wanted items that can bring a recipe among a request's ``k`` best, with ``least``, the score to beat.

    Recipes that have the request's rarest items are scored first; the ``k``-th best of them sets the score.
    """
    wanted = checkpointed(rarest_first(targets, candidates))
    first = compared_pairs(targets, wanted.where(F.col("earlier") < FIRST_RECIPES).withColumn("least", F.lit(0.0)), candidates, exclusion_key)
    ranked = first.withColumn("_r", F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("score"), "recipe_id")))
    reached = targets.select("request_id", F.size("target_items").alias("_size")).join(
        ranked.where(F.col("_r") == k).select("request_id", F.col("score").alias("least")), "request_id", "left").fillna(0.0, ["least"])
    return wanted.join(reached, "request_id").where(F.col("behind") / F.col("_size") >= F.col("least") - 1e-9).drop("_size")


def top_similar(targets: DataFrame, candidates: DataFrame, k: int = 3,
                exclusion_key: str | None = None) -> DataFrame:
    """Top ``k`` candidates per request by Jaccard score, ties to the lowest id.

    ``targets``: ``(request_id, target_items[, exclusion_key])`` with distinct
    items. ``candidates``: ``(recipe_id, Title, items[, exclusion_key])``.
    Candidates whose exclusion key equals the request's are skipped. Zero
    scores still fill the list, from the lowest eligible ids.

    Items that can't lead to a better score than recipes found so far, which are
    the frequent ones such as salt, bring no further recipes.
    """
    key_cols = [exclusion_key] if exclusion_key else []
    candidates, targets = checkpointed(candidates), checkpointed(targets)
    wanted = checkpointed(items_to_search(targets, candidates, k, exclusion_key))
    w = Window.partitionBy("request_id").orderBy(F.desc("score"), "recipe_id")
    best_positive = (compared_pairs(targets, wanted, candidates, exclusion_key)
                     .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r"))

    pool_size = 2 * k - 1
    pool = _lowest_pool(candidates, pool_size, exclusion_key)
    pool_struct = F.struct("recipe_id", "Title", "items", *key_cols)
    pool_list = pool.agg(F.collect_list(pool_struct).alias("p")).scalar()
    filled = targets.withColumn("_pool", pool_list).select(
        "request_id", "target_items", *[F.col(c).alias("_tkey") for c in key_cols],
        F.explode("_pool").alias("c"))
    if exclusion_key:
        filled = filled.where(F.col(f"c.{exclusion_key}") != F.col("_tkey"))
    filled = filled.select("request_id", F.col("c.recipe_id").alias("recipe_id"),
                           F.col("c.Title").alias("Title"),
                           jaccard("target_items", "c.items").alias("score"))
    merged = best_positive.unionByName(filled).dropDuplicates(["request_id", "recipe_id"])
    return (merged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("request_id", F.col("rank").cast("int"), "recipe_id", "Title", "score"))


def similarity_candidates(catalog: DataFrame) -> DataFrame:
    """Titled catalog rows with their distinct parsed items and lower-cased title."""
    return catalog.where(F.col("Title").isNotNull()).select(
        "recipe_id", "Title", F.lower("Title").alias("title_key"),
        F.array_distinct(tx.parse_ingredients("Ingredients")).alias("items"))

import os

import pytest
from larder.operators import ingredients as ing
from conftest import recipes_frame

# A made-up five-recipe catalog.
TABLE = [(0, "Bean Soup", "salt, oil, bean", "x"), (1, "Toast", "salt, oil", "x"),
         (2, "bean soup", "salt, bean", "x"), (3, "Tea", "water", "x"),
         (4, "Rice", "rice, salt, salt", "x")]


def test_top_ingredients_golden(spark):
    top = ing.top_ingredients(ing.parsed_ingredients(recipes_frame(spark, TABLE))).collect()
    assert [(r.rank, r.ingredient, r.n_occurrences, r.n_recipes) for r in top] == [
        (1, "salt", 5, 4), (2, "oil", 2, 2), (3, "bean", 2, 2), (4, "water", 1, 1), (5, "rice", 1, 1)]


def test_pantry_golden(spark):
    catalog = recipes_frame(spark, TABLE)
    requests = spark.createDataFrame([(1, ["salt", " OIL", "water", "rice"]), (2, ["salt", "oil"]),
                                      (3, None), (4, ["salt", "oil", "water", "rice", None, "salt"])],
                                     "request_id long, ingredients array<string>")
    top = ing.top_ingredients(ing.parsed_ingredients(catalog))
    got = {r.request_id: r for r in ing.pantry_suggestions(requests, catalog, top).collect()}
    assert got[1].valid and got[1].recipe_id == 1 and got[1].matches == 2 and got[1].missing == []
    assert got[4].valid and got[4].recipe_id == 1
    assert not got[2].valid and got[2].recipe_id is None
    assert not got[3].valid
    lists = ing.shopping_lists(ing.pantry_suggestions(requests, catalog, top), requests, catalog).collect()
    assert sorted((r.request_id, r.pos, r.ingredient, r.owned) for r in lists) == [
        (1, 0, "salt", True), (1, 1, "oil", True), (4, 0, "salt", True), (4, 1, "oil", True)]


def _brute_force(catalog_rows, targets, exclude_same_title):
    out = {}
    for rid, target_items, target_title in targets:
        scored = []
        for r in catalog_rows:
            if r["Title"] is None:
                continue
            if exclude_same_title and r["Title"].lower() == target_title.lower():
                continue
            a, b = set(target_items), set(r["items"])
            score = len(a & b) / len(a | b) if a and b else 0.0
            scored.append((-score, r["recipe_id"]))
        out[rid] = [x[1] for x in sorted(scored)[:3]]
    return out


def test_frequent_items_bring_no_pairs(spark):
    """Every made-up recipe has salt and water; only those with a request's rare items are compared."""
    compared = []
    for size in (500, 2000):
        recipes = [(i, f"r{i}", ["salt", "water", f"rare{i // 5}", f"own{i}"]) for i in range(size)]
        candidates = spark.createDataFrame(recipes, "recipe_id long, Title string, items array<string>")
        targets = spark.createDataFrame([(n, ["salt", "water", f"rare{n}"]) for n in range(20)], "request_id long, target_items array<string>")
        wanted = ing.items_to_search(targets, candidates, 3)
        compared.append(ing.compared_pairs(targets, wanted, candidates).count())
        found = ing.top_similar(targets, candidates).where("request_id = 7").orderBy("rank").collect()
        assert [(r.recipe_id, r.score) for r in found] == [(35, 0.75), (36, 0.75), (37, 0.75)]
    assert compared == [100, 100]


def test_jaccard_symmetric(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c", "d"]), ([], ["a"]), (["x"], ["x"])],
                               "a array<string>, b array<string>")
    rows = df.select(ing.jaccard("a", "b").alias("ab"), ing.jaccard("b", "a").alias("ba")).collect()
    assert [(r.ab, r.ba) for r in rows] == [(0.25, 0.25), (0.0, 0.0), (1.0, 1.0)]

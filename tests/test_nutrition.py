import datetime as dt

from pyspark.sql import functions as F

from larder.operators import nutrition
from larder.plans import catalog as pc
from larder.sources.tables import RECIPE_SCHEMA

STAMP = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def nutrition_catalog(spark, macros):
    # Made-up nutrition rows, one per macro tuple.
    rows = [(i, f"r{i}", "x", "y", f"i{i}", c, p, cb, f, "Easy", "recipes_nutrition.csv", STAMP)
            for i, (c, p, cb, f) in enumerate(macros)]
    return spark.createDataFrame(rows, RECIPE_SCHEMA)


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, calories int, protein int, carbs int, fat int")


def test_score_golden(spark):
    catalog = nutrition_catalog(spark, [(1900.0, 110.0, 250.0, 63.0)])
    got = nutrition.score_meal_plans(catalog, requests(spark, [(1, 2000, 100, 250, 70)])).first()
    assert abs(got.score - 45.0) < 1e-9 and got.n_recipes == 1 and got.plan == 1


def test_plan_vs_target_golden(spark):
    plans = spark.createDataFrame(
        [(1, 7, [1, 2], 45.0, 1900.0, 110.0, 250.0, 63.0, 2000, 100, 250, 70)],
        "request_id long, attempt int, recipe_ids array<bigint>, score double, calories double, "
        "protein double, carbs double, fat double, t_calories int, t_protein int, t_carbs int, t_fat int")
    got = {r.macro: (r.diff, r.pct, r.direction) for r in nutrition.plan_vs_target(plans).collect()}
    assert got == {"calories": (-100, 5, "under"), "protein": (10, 10, "over"),
                   "carbs": (0, 0, "under"), "fat": (-7, 10, "under")}


def test_search_winner_rule(spark):
    scored = spark.createDataFrame([(1, 1, 40.0), (1, 2, 9.0), (1, 3, 2.0), (2, 1, 40.0), (2, 2, 12.0),
                                    (2, 3, 12.0)], "request_id long, attempt int, score double")
    best = {r.request_id: r.attempt for r in nutrition.winning_plans(scored).collect()}
    assert best == {1: 2, 2: 2}


def test_search_plans_are_consistent(spark, sf001):
    catalog = pc.read_catalog(spark, sf001)
    reqs = pc.load(spark, sf001, "macro_requests")
    plans = nutrition.search_meal_plans(catalog, reqs, attempts=300).collect()
    macros = {r.recipe_id: r for r in nutrition.nutrition_rows(catalog).collect()}
    assert len(plans) == reqs.count()
    for p in plans:
        ids = list(p.recipe_ids)
        assert 3 <= len(ids) <= 5 and len(set(ids)) == len(ids)
        for m in nutrition.MACROS:
            assert abs(sum(getattr(macros[i], m) for i in ids) - getattr(p, m)) < 1e-6
    again = {r.request_id: list(r.recipe_ids) for r in
             nutrition.search_meal_plans(catalog.repartition(3), reqs, attempts=300).collect()}
    assert again == {p.request_id: list(p.recipe_ids) for p in plans}


def test_pairing_without_inlining(spark, sf001):
    catalog = pc.read_catalog(spark, sf001, ["source_file", "Calories", "Protein", "Carbs", "Fat"])
    reqs = pc.load(spark, sf001, "macro_requests")
    plans = spark.range(7).select(F.col("id").cast("int").alias("plan"))
    targets = nutrition.request_targets(reqs)
    inline = {(r.plan, r.request_id) for r in nutrition.pair_with_requests(plans, targets).collect()}
    spread = {(r.plan, r.request_id) for r in nutrition.pair_with_requests(plans, targets, max_inline=6).collect()}
    assert inline == spread and len(spread) == 7 * reqs.count()
    assert nutrition.score_meal_plans(catalog, reqs).count() > 0

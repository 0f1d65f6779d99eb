"""Whole reports, as text, on made-up recipes and requests."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators import images, metrics, sampling
from larder.plans import meals
from larder.sources.tables import RECIPE_SCHEMA


def _made_up_catalog(spark):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "Salad", "salt, oil, leek", "Toss.", "salad"), (2, "SALAD", "salt, oil", None, None), (3, "Soup", "salt, leek, rice", "Boil.", "x"),
            (4, "Rice", "rice, salt, oil, leek", "Steam.", "x"), (5, None, "salt, oil, leek, rice", "Stir.", "x")]
    files = spark.createDataFrame([("/p/salad.jpg", "salad.jpg")], "path string, file_name string")
    return spark.createDataFrame([(*r, 1.0, 2.0, 3.0, 4.0, None, "f", now) for r in rows], RECIPE_SCHEMA), files


def test_plan_lines(spark):
    rows = [(7, m, [1, 2], t, g, t - g, p, d) for m, t, g, p, d in [
        ("calories", 2100, 2000, 5, "over"), ("protein", 80, 80, 0, "under"), ("carbs", 200, 0, 20000, "over"), ("fat", 63, 70, 10, "under")]]
    report = spark.createDataFrame(rows, "request_id long, macro string, recipe_ids array<long>, total long, target int, diff long, "
                                         "pct long, direction string")
    lines = [r.line for r in meals.plan_lines(report).orderBy("line_no").collect()]
    assert lines == ["📊 Totals vs Targets:", "  Calories: 2100 / 2000 kcal", "  Protein:  80 / 80 g", "  Carbs:    200 / 0 g",
                     "  Fat:      63 / 70 g", "", "🔍 Differences:", "  Calories: 100 kcal (5% over)", "  Protein:  0 g (0% under)",
                     "  Carbs:    200 g (20000% over)", "  Fat:      -7 g (10% under)"]


def test_runs_are_compared_on_shared_recipes(spark):
    rows = [("a", 1, 0.2), ("a", 1, 0.4), ("a", 2, 0.5), ("b", 1, 0.9), ("b", 3, 0.1), ("c", 9, 1.0)]
    scores = spark.createDataFrame(rows, "run_id string, recipe_id long, bleu4 double").withColumns(
        {"rouge_l": F.lit(0.0), "meteor": F.lit(1.0)})
    (row,) = metrics.compare_runs(scores).collect()
    assert (row.run_a, row.run_b, row.n_recipes, round(row.bleu4_a, 9), row.bleu4_b, row.meteor_a) == ("a", "b", 1, 0.3, 0.9, 1.0)


def test_crops_keep_their_bounds(spark):
    pixels = spark.range(300).select(F.col("id").alias("image_id"), (F.col("id") % 37 + 9).cast("int").alias("height"),
                                     (F.col("id") % 53 + 7).cast("int").alias("width"), F.lit(1).alias("channels"))
    pixels = pixels.withColumn("data", F.repeat(F.lit("x"), F.lit(5000)).cast("binary"))
    boxes = images.augment_params(pixels).join(pixels, "image_id")
    ratio, share = F.col("crop_w") / F.col("crop_h"), F.col("crop_w") * F.col("crop_h") / (F.col("width") * F.col("height"))
    assert boxes.where(~ratio.between(3 / 4, 4 / 3) | ~share.between(0.08, 1)).count() < 0.01 * boxes.count()


def test_picks_by_name_have_their_columns(spark):
    eligible = spark.range(30).select(F.col("id").alias("recipe_id"), F.format_string("soup-%d", "id").alias("Image_Name"),
                                      F.format_string("/p/%d.jpg", "id").alias("image_path"))
    picked = sampling.pick_by_name(eligible)
    assert picked.columns == ["rank", "pattern", "recipe_id", "image_path"] and picked.count() == 10


def test_extreme_times_and_escapes(spark):
    df = spark.createDataFrame([("Wait 99999999999999999999 minutes, then 1 hour.", r"['\101b']"), ("2 hours", r"['\\101b']")], "t string, i string")
    found = df.select(tx.cook_minutes("t").alias("m"), tx.decode_list_literal("i").alias("d")).collect()
    assert [r.m for r in found] == [(1 << 63) - 1, 120]
    assert [r.d.decoded for r in found] == [False, True] and found[1].d["items"] == ["\\101b"]

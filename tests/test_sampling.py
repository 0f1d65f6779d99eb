import math

import pytest
from pyspark.sql import functions as F

from larder.operators import ranking, sampling


def ids(spark, n, parts=4):
    return spark.range(n).withColumnRenamed("id", "recipe_id").repartition(parts)


def test_sample_exact_size_and_repeatable(spark):
    a = {r.recipe_id for r in sampling.sample_exact(ids(spark, 1003), 0.6).collect()}
    b = {r.recipe_id for r in sampling.sample_exact(ids(spark, 1003, 7), 0.6).collect()}
    c = {r.recipe_id for r in sampling.sample_exact(ids(spark, 1003), 0.6, seed="other").collect()}
    assert len(a) == math.floor(1003 * 0.6) and a == b and a != c


def test_splits(spark):
    split = sampling.split_random(ids(spark, 501), 0.9).collect()
    assert sum(r.split == "train" for r in split) == math.floor(501 * 0.9) and len(split) == 501
    ordered = sampling.split_ordered(ids(spark, 11), 0.8).collect()
    assert sorted(r.recipe_id for r in ordered if r.split == "train") == list(range(8))


def test_stratified_counts(spark):
    df = spark.range(300).select(F.col("id").alias("recipe_id"),
                                 F.when(F.col("id") < 200, "hot").otherwise(
                                     F.concat(F.lit("t"), (F.col("id") % 37).cast("string"))).alias("Title"))
    rows = sampling.split_stratified(df, "Title").collect()
    per = {}
    for r in rows:
        c = per.setdefault(r.Title, [0, 0])
        c[0] += 1
        c[1] += r.split == "val"
    for _, (c, v) in per.items():
        assert v == math.floor(0.2 * c + 0.5)


def test_batches(spark):
    rows = sampling.assign_batches(ids(spark, 37), epochs=3, batch_size=16).collect()
    assert len(rows) == 111
    for e in (1, 2, 3):
        slots = sorted((r.batch, r.slot) for r in rows if r.epoch == e)
        assert slots == [(p // 16, p % 16) for p in range(37)]
    orders = [[r.recipe_id for r in sorted((r for r in rows if r.epoch == e), key=lambda r: (r.batch, r.slot))]
              for e in (1, 2)]
    assert orders[0] != orders[1]


def test_picks(spark):
    eligible = spark.createDataFrame(
        [(i, f"/p/{i % 9}.jpg", t) for i, t in enumerate(
            ["Turkey Pie", "Pork Bun", "Beef Stew", "Green Salad", "Tea", "Cake", "Bread Loaf", "Chicken Soup",
             "Plain Rice", "Pasta", "Toast", "Jam"])],
        "recipe_id long, image_path string, Title string")
    picks = sampling.pick_by_keyword(eligible, 10).orderBy("rank").collect()
    assert [r.rank for r in picks] == list(range(1, 11))
    paths = [r.image_path for r in picks]
    keyword_rows = [r for r in picks if r.keyword is not None]
    assert [r.keyword for r in keyword_rows] == ["turkey", "pork", "chicken", "beef", "salad", "soup",
                                                 "pasta", "bread"]
    assert len(set(p for r, p in zip(picks, paths) if r.keyword is None)) == len(
        [r for r in picks if r.keyword is None])
    few = sampling.pick_by_keyword(eligible.limit(4), 10).collect()
    assert len(few) == 4 and all(r.keyword is None for r in few)


def test_title_positions_follow_byte_order(spark):
    from larder.operators.ranking import with_order_position
    # Made-up titles covering empty, one-character, accented, emoji and case variants.
    titles = ["", "a", "ab", "b", "B", "é", "é", "zz", "Z", "ä", "🍰 cake", "abc", "a b"]
    df = spark.createDataFrame([(t,) for t in titles], "Title string")
    got = {r.Title: r.pos for r in with_order_position(df, "Title").collect()}
    expected = sorted(titles, key=lambda t: t.encode("utf-8"))
    assert [t for t, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected


@pytest.mark.parametrize("value", ["concat('Creamy soup of the day no. ', lpad(id, 9, '0'))", "if(id = 2999, 1L << 60, id)"])
def test_ordered_buckets_stay_even(spark, value):
    df = spark.range(3000).select("id", F.expr(value).alias("v"))
    sizes = [r["count"] for r in ranking._with_order_bucket(df, "v").groupBy("_bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 2 * ranking.SAMPLED_PER_BUCKET
    assert ranking.with_order_position(df, "v").where("pos != id").isEmpty()
    for cut in (0, 1, 1777, 3000):
        below = ranking.with_order_cutoff(df, "v", lambda n: cut)
        assert below.where(F.col("below") != (F.col("id") < cut)).isEmpty() and below.count() == 3000


def test_empty_tables_have_no_positions(spark):
    nothing = spark.createDataFrame([], "v long")
    assert ranking.with_order_position(nothing, "v").isEmpty()
    assert ranking.with_order_cutoff(nothing, "v", lambda n: 0).isEmpty()

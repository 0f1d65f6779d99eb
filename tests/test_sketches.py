import os

import pytest
from pyspark.sql import functions as F

from larder.plans import catalog as pc


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_ingredients_within_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    parsed = pc.ing.parsed_ingredients(pc.read_catalog(spark, tables, ["Ingredients"]))
    exact = {r.i: r.n for r in parsed.select(F.explode("ingredients").alias("i")).groupBy("i")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    approx = pc.approx_top_ingredients_query(spark, tables).collect()
    assert len(approx) == min(25, len(exact))
    for r in approx:
        assert abs(r.n_occurrences - exact[r.ingredient]) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    threshold = ranked[24] + 0.002 * total if len(ranked) >= 25 else -1
    reported = {r.ingredient for r in approx}
    assert all(i in reported for i, n in exact.items() if n > threshold)
    assert [r.rank for r in approx] == list(range(1, len(approx) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_title_count_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = pc.read_catalog(spark, tables, ["Title"]).where(F.col("Title").isNotNull()).select(
        "Title").distinct().count()
    estimate = pc.approx_title_count_query(spark, tables).first().n_titles
    assert abs(estimate - exact) <= 0.05 * exact

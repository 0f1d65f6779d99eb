import os

import pytest

from larder import cli
from larder.plans import catalog as pc
from larder.plans import evaluation as pe
from larder.sources import store
from larder.sources.tables import RECIPE_VERSIONS, load


def test_ingest_writes_catalog_and_reports(spark, tmp_path, sf001):
    out = str(tmp_path / "catalog")
    stats = pc.run_ingest(spark, f"{sf001}/recipes.parquet", out)
    raw = load(spark, sf001, "recipes")
    table = store.read_keyed_table(spark, out, *RECIPE_VERSIONS)
    assert stats["input_rows"] == raw.count()
    assert stats["catalog_rows"] == table.count() == raw.select("recipe_id").distinct().count()
    assert stats["exact_copies"] + stats["superseded_versions"] == stats["input_rows"] - stats["catalog_rows"]


def test_ingest_fails_before_writing(spark, tmp_path, sf001):
    bad = str(tmp_path / "bad")
    load(spark, sf001, "recipes").drop("Instructions").write.parquet(bad)
    out = str(tmp_path / "never")
    with pytest.raises(ValueError):
        pc.run_ingest(spark, bad, out)
    assert not os.path.exists(out)
    renamed = str(tmp_path / "renamed")
    load(spark, sf001, "recipes").withColumnRenamed("Image_Name", " photo image ").write.parquet(renamed)
    pc.run_ingest(spark, renamed, str(tmp_path / "ok"))
    assert "Image_Name" in store.read_keyed_table(spark, str(tmp_path / "ok"), *RECIPE_VERSIONS).columns


def test_text_reports(spark, tmp_path, sf0001):
    out = str(tmp_path / "top")
    pc.write_top_ingredients_report(spark, sf0001, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == pc.top_ingredients_query(spark, sf0001).count()
    assert lines[0].startswith("1. ")
    times = str(tmp_path / "times")
    cli.main(["cooking-times", sf0001, times])
    assert spark.read.text(times).count() == pc.read_catalog(spark, sf0001, []).count()


def test_postprocess_job(spark, tmp_path, sf0001):
    out = str(tmp_path / "post")
    pe.run_inference_postprocess(spark, f"{sf0001}/generations.parquet", f"{sf0001}/templates.parquet", out)
    n = load(spark, sf0001, "generations").count()
    assert spark.read.text(f"{out}/text").count() == n
    assert spark.read.parquet(f"{out}/results").count() == n

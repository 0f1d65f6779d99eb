import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import catalog as cat
from larder.operators import training
from larder.sources import store
from larder.sources.tables import RECIPE_VERSIONS, load
from larder.streaming import jobs


def _same(a, b):
    cols = b.columns
    return a.select(cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(cols)).count() == 0


def test_merge_is_idempotent(spark, tmp_path, sf001):
    recipes = load(spark, sf001, "recipes")
    cutoff = F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    path = str(tmp_path / "catalog")
    store.merge_into(spark, path, recipes.where(F.col("updated_at") < cutoff), *RECIPE_VERSIONS)
    batch = recipes.where(F.col("updated_at") >= cutoff)
    store.merge_into(spark, path, batch, *RECIPE_VERSIONS)
    once = store.read_keyed_table(spark, path, *RECIPE_VERSIONS).collect()
    store.merge_into(spark, path, batch, *RECIPE_VERSIONS)
    twice = store.read_keyed_table(spark, path, *RECIPE_VERSIONS)
    expected = cat.current_catalog(recipes)
    assert _same(twice, expected) and len(once) == expected.count()


def test_materialize_rebuilds_incomplete(spark, tmp_path):
    path = str(tmp_path / "set")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    spark.range(2).write.parquet(path)
    assert store.materialize(spark, path, build).count() == 5 and len(calls) == 1
    assert store.materialize(spark, path, build).count() == 5 and len(calls) == 1


def _split_into_files(spark, df, folder, parts):
    pieces = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        pieces.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_streaming_catalog_restart(spark, tmp_path, sf001):
    recipes = load(spark, sf001, "recipes")
    staged = str(tmp_path / "staged")
    _split_into_files(spark, recipes, staged, 4)
    source = str(tmp_path / "source")
    import shutil
    import os
    os.makedirs(source)
    for name in sorted(os.listdir(staged))[:2]:
        shutil.copytree(f"{staged}/{name}", f"{source}/{name}")
    table, ckpt = str(tmp_path / "catalog"), str(tmp_path / "ckpt")
    jobs.start_catalog_upsert(spark, f"{source}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    for name in sorted(os.listdir(staged))[2:]:
        shutil.copytree(f"{staged}/{name}", f"{source}/{name}")
    jobs.start_catalog_upsert(spark, f"{source}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _same(store.read_keyed_table(spark, table, *RECIPE_VERSIONS), cat.current_catalog(recipes))


def test_streaming_training_monitor(spark, tmp_path, sf001):
    log = load(spark, sf001, "batch_losses")
    source = str(tmp_path / "log")
    _split_into_files(spark, log, source, 3)
    table, ckpt = str(tmp_path / "metrics"), str(tmp_path / "ckpt")
    jobs.start_training_monitor(spark, f"{source}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_epoch_table(spark, table)
    assert _same(got, training.training_log_rollup(log))


def test_generation_monitor_counts(spark, tmp_path, sf001):
    gens = load(spark, sf001, "generations")
    source = str(tmp_path / "gens")
    _split_into_files(spark, gens, source, 3)
    table, ckpt = str(tmp_path / "monitor"), str(tmp_path / "ckpt")
    jobs.start_generation_monitor(spark, f"{source}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_monitor_table(spark, table)
    assert _same(got, jobs.hourly_generation_counts(jobs.generation_flags(gens)))
    per_run = {r.run_id: r.n for r in got.groupBy("run_id").agg(F.sum("n").alias("n")).collect()}
    assert per_run == {r.run_id: r["count"] for r in gens.groupBy("run_id").count().collect()}


def test_named_merges_count_once(spark, tmp_path):
    path, keys = str(tmp_path / "table"), (["id"], ["v"])
    rows = [spark.range(10 * i, 10 * i + 15).select("id", F.lit(i).alias("v")) for i in range(3)]
    for i in (2, 0, 1, 0):  # versions arrive out of order, and one merge comes twice
        store.merge_into(spark, path, rows[i], *keys, f"stream-{i}")
    store.merge_into(spark, path, rows[0].withColumn("v", F.lit(9)), *keys, "stream-0")
    found = {r.id: r.v for r in store.read_keyed_table(spark, path, *keys).collect()}
    assert found == {i: min(i // 10, 2) for i in range(35)}


@pytest.mark.parametrize("step", ["newest_versions", "rename_path"])
def test_a_merge_stopped_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, step):
    def stop(*args, **kwargs):
        raise InterruptedError(step)

    path, keys = str(tmp_path / "table"), (["id"], ["v"])
    rows = [spark.range(10 * i, 10 * i + 15).select("id", F.lit(i).alias("v")) for i in range(2)]
    store.merge_into(spark, path, rows[0], *keys)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, step, stop)
        with pytest.raises(InterruptedError):
            store.merge_into(spark, path, rows[1], *keys, "again")
    assert store.read_keyed_table(spark, path, *keys).count() == 15
    store.merge_into(spark, path, rows[1], *keys, "again")
    assert {r.id: r.v for r in store.read_keyed_table(spark, path, *keys).collect()} == {i: min(i // 10, 1) for i in range(25)}


def test_monitor_reads_only_touched_epochs(spark):
    columns = "run_id string, epoch int, split string, batch int"
    seen = spark.createDataFrame([("a", 1, "train", 1), ("a", 2, "train", 1), ("a", 2, "val", 1), ("b", 2, "train", 1)], columns)
    news = spark.createDataFrame([("a", 2, "train", 2), ("a", 2, "train", 3)], columns)
    assert [tuple(r) for r in jobs.touched_epochs(seen, news).select("run_id", "epoch", "split", "batch").collect()] == [("a", 2, "train", 1)]


def test_streams_with_their_own_checkpoints_share_a_table(spark, tmp_path, sf001):
    recipes = load(spark, sf001, "recipes")
    table = str(tmp_path / "catalog")
    for i, half in enumerate(recipes.randomSplit([0.5, 0.5], seed=2)):
        half.write.parquet(f"{tmp_path}/source{i}")
        jobs.start_catalog_upsert(spark, f"{tmp_path}/source{i}", table, f"{tmp_path}/ckpt{i}").awaitTermination()
    assert _same(store.read_keyed_table(spark, table, *RECIPE_VERSIONS), cat.current_catalog(recipes))

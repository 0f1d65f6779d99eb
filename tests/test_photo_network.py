import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import recipes_frame
from larder.operators import photo_network as net
from larder.plans import photo_classifier as job
from larder.sources.tables import DISH_PHOTO_SCHEMA
from larder.streaming import photo_lookup as lookup
from larder.streaming.jobs import run_to_end


def made_up_photos():
    """Made-up photos: bright and dark halves, side by side or one above the other, so that both dishes have the same mean photo."""
    rng, rows = np.random.default_rng(3), []
    for number in range(80):
        photo = np.zeros((10 + number % 3, 12, 3))
        half = (slice(None), slice(6)) if number % 2 else (slice(5), slice(None))
        photo[half] = 200
        if number % 4 > 1:
            photo = 200 - photo
        data = (photo + rng.integers(0, 40, photo.shape)).astype(np.uint8).tobytes()
        rows.append((number, None if number >= 76 else ["Soup", "Pie"][number % 2], photo.shape[0], 12, 3, data))
    return rows + [(100, "Soup", 10, 12, 3, b"short"), (101, None, 10, 12, 3, None), (102, "Cake", 10, 12, 2, bytes(240))]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    photos = spark.createDataFrame(made_up_photos(), DISH_PHOTO_SCHEMA)
    path = str(tmp_path_factory.mktemp("network") / "model")
    return path, {row.photo_id: row for row in job.train_photo_classifier(photos, path).collect()}


def test_every_sound_photo_gets_its_dish(spark, trained):
    path, rows = trained
    assert sorted(rows) == list(range(80))
    assert [row.split for row in rows.values()].count("new") == 4
    assert all(row.predicted == ["Soup", "Pie"][number % 2] and 0.5 < row.confidence <= 1 for number, row in rows.items())
    for dish in ("Soup", "Pie"):
        assert [row.split for row in rows.values() if row.dish == dish].count("val") == 8  # of 38
    epochs = spark.read.parquet(f"{path}/epochs")
    assert {tuple(row) for row in epochs.groupBy("split").agg(F.min("epoch"), F.count_if(F.col("loss") >= 0) == F.max("epoch")).collect()} == {
        ("train", 1, True), ("val", 1, True)}
    with pytest.raises(FileExistsError):
        job.run_photo_classifier(spark, "unused", path, "unused")


def test_grid_averages_areas():
    photo = np.zeros((16, 16, 3), np.uint8)
    photo[:8] = 100
    grid = net.photo_grid(photo).reshape(8, 8, 3)
    assert np.allclose(grid[:3], grid[0, 0, 0]) and np.allclose(grid[5:], -grid[0, 0, 0]) and grid[0, 0, 0] > 0.9
    assert not net.photo_grid(np.full((3, 5, 3), 9, np.uint8)).any()


@pytest.mark.parametrize("losses, best, epochs", [
    ([5, 3, 4, 3, 3, 6, 7, 1], 1, 7),                # five epochs without a lower loss than 3; a tie is not lower
    ([9, 8, 7, 6], 3, 4),                            # still falling at the last epoch
    ([math.nan, 2, 4, 4, 4, 1, 4], 5, 7)])
def test_best_epoch_and_early_stop(losses, best, epochs):
    calls = []

    def train(model):
        calls.append(model)
        return len(calls) - 1, losses[len(calls) - 1]

    assert net.keep_best(train, max_epochs=len(losses)) == best
    assert calls == [None, *range(epochs - 1)]


def test_one_dish_is_refused(spark):
    rows = [row[:1] + ("Soup",) + row[2:] for row in made_up_photos()[:4]]
    with pytest.raises(ValueError):
        net.fit_network(net.split_photos(spark.createDataFrame(rows, DISH_PHOTO_SCHEMA)))


def test_streamed_photos_get_recipes_once(spark, trained, tmp_path):
    path, expected = trained
    catalog = recipes_frame(spark, [(7, "Pie", "flour", None), (5, "Pie", None, "Bake."), (1, "pie", "x", "y")])
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    rows = made_up_photos()
    for part in (rows[:30], rows[30:60], rows[60:]):  # the stream stops and starts again between the parts
        spark.createDataFrame(part, DISH_PHOTO_SCHEMA).coalesce(2).write.mode("append").parquet(f"{tmp_path}/photos")
        run_to_end(lookup.start_photo_lookup(spark, f"{tmp_path}/photos", path, catalog, table, checkpoint, max_files_per_trigger=1))
    found = lookup.read_photo_recipes(spark, table).collect()
    assert sorted(row.photo_id for row in found) == list(range(80))
    for row in found:
        assert row.dish == expected[row.photo_id].predicted and abs(row.confidence - expected[row.photo_id].confidence) < 1e-9
        recipe = (5, None, "Bake.") if row.dish == "Pie" else (None, "Recipe details not found", "Recipe details not found")
        assert (row.recipe_id, row.Ingredients, row.Instructions) == recipe
    assert {row.photo_id: row.error for row in lookup.read_bad_photos(spark, table).collect()} == {
        100: "pixel data has 5 bytes, expected 360", 101: "no pixel data", 102: "unsupported channel count 2"}

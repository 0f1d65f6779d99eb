import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("larder-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def recipes_frame(spark, rows):
    """A recipes table built from ``(recipe_id, Title, Ingredients, Instructions)`` tuples."""
    import datetime as dt
    from larder.sources.tables import RECIPE_SCHEMA
    stamp = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    full = []
    for r in rows:
        rid, title, ingredients, instructions = r[:4]
        image = r[4] if len(r) > 4 else f"img-{rid}"
        difficulty = r[5] if len(r) > 5 else None
        full.append((rid, title, ingredients, instructions, image, None, None, None, None, difficulty,
                     "recipes_main.csv", stamp))
    return spark.createDataFrame(full, RECIPE_SCHEMA)

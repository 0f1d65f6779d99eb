"""Reading the Parquet tables a deployment keeps in one folder.

A tables folder holds ``<name>.parquet`` for each input: ``recipes``,
``image_files``, ``pixels``, ``features``, ``generations``, ``batch_losses``,
``templates``, ``vocabulary`` and the request tables. Column pruning and
filters push down into these scans, so jobs select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECIPE_SCHEMA = T.StructType([
    T.StructField("recipe_id", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Ingredients", T.StringType()),
    T.StructField("Instructions", T.StringType()),
    T.StructField("Image_Name", T.StringType()),
    T.StructField("Calories", T.DoubleType()),
    T.StructField("Protein", T.DoubleType()),
    T.StructField("Carbs", T.DoubleType()),
    T.StructField("Fat", T.DoubleType()),
    T.StructField("Difficulty", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

#: Key and version columns of a recipe catalog.
RECIPE_VERSIONS = (["recipe_id"], ["updated_at"])

RECIPE_COLUMNS = [f.name for f in RECIPE_SCHEMA.fields]

GENERATION_SCHEMA = T.StructType([
    T.StructField("generation_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("recipe_id", T.LongType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

BATCH_LOSS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

DISH_PHOTO_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("dish", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))

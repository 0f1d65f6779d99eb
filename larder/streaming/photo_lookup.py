"""Recipes for photos as they arrive.

Each streamed photo gets the dish that a trained network sees on it, and that
dish's first recipe. Spark's file sink keeps the results: it lists a
micro-batch's files only once, so a restart from the checkpoint neither loses
nor doubles a photo.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.ingredients import broadcast_if_small
from larder.operators.models import NOT_FOUND, first_recipe_per_title
from larder.operators.photo_network import GRID_SIDE, name_dishes, with_grids
from larder.plans.catalog import TEXT_COLUMNS, read_catalog
from larder.plans.photo_classifier import load_network, network_location, train_photo_classifier
from larder.session import checkpointed, path_exists, scratch_path
from larder.sources.tables import DISH_PHOTO_SCHEMA, load, table_path
from larder.streaming.jobs import run_to_end, table_stream


def dish_recipes(catalog: DataFrame, network: PipelineModel) -> DataFrame:
    """Each dish that the network knows, with the lowest-id recipe of exactly that title."""
    dishes = catalog.sparkSession.createDataFrame([(name,) for name in network.stages[-1].getLabels()], "predicted string")
    named = catalog.join(broadcast_if_small(dishes), F.col("Title") == F.col("predicted"), "left_semi")
    found = dishes.join(first_recipe_per_title(named), F.col("Title") == F.col("predicted"), "left")
    texts = [F.when(F.col("recipe_id").isNull(), F.lit(NOT_FOUND)).otherwise(F.col(c)).alias(c) for c in ("Ingredients", "Instructions")]
    return found.select("predicted", "recipe_id", *texts)


def look_up_photos(photos: DataFrame, network: PipelineModel, recipes: DataFrame) -> DataFrame:
    """Dish, confidence and recipe of each photo; a bad photo has none, but an ``error``."""
    nothing = F.array_repeat(F.lit(0.0), 3 * GRID_SIDE ** 2)
    seen = with_grids(photos).select("photo_id", "error", array_to_vector(F.coalesce("grid", nothing)).alias("features"))
    sound = F.col("error").isNull()
    named = name_dishes(seen, network).withColumns({c: F.when(sound, F.col(c)) for c in ("predicted", "confidence")})
    return named.join(recipes, "predicted", "left").select(
        "photo_id", F.col("predicted").alias("dish"), "confidence", "recipe_id", "Ingredients", "Instructions", "error",
        sound.alias("sound"))


def start_photo_lookup(spark: SparkSession, source_path: str, model_path: str, catalog: DataFrame, table_path: str,
                       checkpoint_path: str, max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream photos from ``source_path``; recipes are those of ``catalog`` when the stream starts.

    ``<table>/sound=true`` receives the photos with their recipes, ``<table>/sound=false`` the bad ones with the reason.
    """
    network = load_network(spark, model_path)
    recipes = broadcast_if_small(checkpointed(dish_recipes(catalog, network)))
    photos = table_stream(spark, source_path, DISH_PHOTO_SCHEMA, max_files_per_trigger).drop("dish")
    writer = look_up_photos(photos, network, recipes).writeStream.format("parquet").partitionBy("sound")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.option("checkpointLocation", checkpoint_path).start(table_path)


def read_photo_recipes(spark: SparkSession, table_path: str) -> DataFrame:
    """The photos looked up so far, without the bad ones."""
    return spark.read.parquet(table_path).where("sound = 'true'").drop("sound", "error")


def read_bad_photos(spark: SparkSession, table_path: str) -> DataFrame:
    """``photo_id, error`` of the photos set aside so far."""
    return spark.read.parquet(table_path).where("sound = 'false'").select("photo_id", "error")


def streaming_photo_lookup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole photo stream with the saved network; it is trained only where none is saved yet."""
    model_path, root = network_location(spark, tables_dir), scratch_path(spark, "photo-stream")
    if not path_exists(spark, model_path):
        train_photo_classifier(load(spark, tables_dir, "dish_photos"), model_path)
    run_to_end(start_photo_lookup(spark, table_path(tables_dir, "dish_photos"), model_path,
                                  read_catalog(spark, tables_dir, TEXT_COLUMNS), f"{root}/table", f"{root}/checkpoint"))
    return read_photo_recipes(spark, f"{root}/table")

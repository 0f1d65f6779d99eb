"""Jobs that fit a text model on recipes and score texts with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators import text_model as tm
from larder.operators.sampling import split_ordered
from larder.plans.catalog import TEXT_COLUMNS, read_catalog
from larder.session import checkpointed, scratch_path
from larder.sources.tables import load


def held_out_perplexity(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit on the first 80% of the recipes, save the model at ``model_path``, and score the others with it."""
    vocabulary = load(spark, tables_dir, "vocabulary")
    text = tx.compose_text("Title", "Ingredients", "Instructions", "\n")
    catalog = split_ordered(read_catalog(spark, tables_dir, TEXT_COLUMNS)).select("recipe_id", "split", text.alias("text"))
    tokens = checkpointed(tm.token_ids(catalog, "recipe_id", "text", vocabulary).join(catalog.select("recipe_id", "split"), "recipe_id"))
    tm.fit_text_model(tokens.where("split = 'train'")).write.parquet(model_path)
    return tm.perplexities(tokens.where("split = 'val'"), spark.read.parquet(model_path), "recipe_id", vocabulary.count())


def held_out_perplexity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return held_out_perplexity(spark, tables_dir, scratch_path(spark, "text-model"))


def write_held_out_perplexity(spark: SparkSession, tables_dir: str, model_path: str, out_path: str) -> dict:
    """Job: save the model and each held-out recipe's perplexity; returns their mean."""
    held_out_perplexity(spark, tables_dir, model_path).write.parquet(out_path)
    return spark.read.parquet(out_path).agg(F.avg("perplexity").alias("mean_perplexity"), F.count("*").alias("recipes")).first().asDict()

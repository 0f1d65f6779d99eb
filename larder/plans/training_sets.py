"""Training-set jobs: samples, splits, batches, evaluation picks and the three
prepared sets (captioning, compact captioning, photo classifier).

Sizes are exact and draws are seeded, so reruns give the same rows on any
cluster shape. Each job writes its outputs under one output folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators import catalog as cat
from larder.operators import images as img
from larder.operators import models
from larder.operators import sampling
from larder.operators.ranking import with_cutoff_flags
from larder.plans.catalog import CATALOG_CTE, TEXT_COLUMNS, read_catalog
from larder.session import checkpoint_root, file_versions
from larder.sources import store
from larder.sources.tables import RECIPE_VERSIONS, load


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "image_files").select("path", "file_name")


def sample_exact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_exact(read_catalog(spark, tables_dir, []), 0.6)


def split_random_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.split_random(read_catalog(spark, tables_dir, []), 0.9)


def split_ordered_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.split_ordered(read_catalog(spark, tables_dir, []), 0.8)


def split_stratified_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    titled = read_catalog(spark, tables_dir, ["Title"]).where(F.col("Title").isNotNull()).select("recipe_id", "Title")
    return sampling.split_stratified(titled, "Title").select("recipe_id", "Title", "split")


def _with_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return img.with_images(read_catalog(spark, tables_dir, ["Title", "Image_Name"]), _files(spark, tables_dir))


def assign_batches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.assign_batches(_with_photos(spark, tables_dir).select("recipe_id"), epochs=20, batch_size=16)


def pick_by_keyword_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    eligible = _with_photos(spark, tables_dir).select("recipe_id", "image_path", "Title")
    return sampling.pick_by_keyword(eligible, 10)


def pick_by_name_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    eligible = _with_photos(spark, tables_dir).select("recipe_id", "Image_Name", "image_path")
    return sampling.pick_by_name(eligible, 10)


# ---------------------------------------------------------------------------
# Image-to-recipe captioning set

def caption_training_set(catalog: DataFrame, files: DataFrame, sample_fraction: float = 0.6,
                         train_fraction: float = 0.9) -> DataFrame:
    """Recipes with a photo, an exact seeded sample, marked text and a split."""
    photos = img.with_images(catalog, files)
    sampled = sampling.sample_exact(photos, sample_fraction, seed="caption-sample")
    split = sampling.split_random(sampled, train_fraction, seed="caption-split")
    return split.select("recipe_id", "image_path",
                        tx.compose_text("Title", "Ingredients", "Instructions", "\n").alias("text"), "split")


def prepare_caption_training_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caption_training_set(read_catalog(spark, tables_dir, TEXT_COLUMNS + ["Image_Name"]), _files(spark, tables_dir))


def write_caption_training_set(spark: SparkSession, catalog_path: str, photo_store_path: str,
                               out_path: str) -> None:
    """Job: build the captioning set from a catalog and a photo-store listing.

    Writes ``<out>/sample_csv`` (headered CSV of the sample) and
    ``<out>/sets/split=train|val`` (Parquet).
    """
    catalog = store.read_keyed_table(spark, catalog_path, *RECIPE_VERSIONS)
    files = spark.read.parquet(photo_store_path).select("path", "file_name")
    from larder.sources.csv import write_csv
    built = caption_training_set(catalog, files).checkpoint(eager=True)
    write_csv(built, f"{out_path}/sample_csv")
    built.write.partitionBy("split").parquet(f"{out_path}/sets")


# ---------------------------------------------------------------------------
# Compact captioning set

def small_caption_set(catalog: DataFrame, files: DataFrame, sample_fraction: float = 0.2,
                      train_fraction: float = 0.8, seed: str = "small-caption") -> DataFrame:
    """Complete recipes, cleaned text, length filters, key-joined photos, an
    exact 20% sample (halves to even) and the first 80% of the draw as train."""
    import math
    complete = cat.drop_incomplete(catalog)
    cleaned = cat.filter_min_length(cat.clean_text(complete))
    photos = img.attach_images_by_key(complete, files).select("recipe_id", "image_path")
    rows = (cleaned.join(photos, "recipe_id").join(complete.select("recipe_id", "Title"), "recipe_id")
            .withColumn("full_text", F.concat(F.lit("TITLE: "), "Title", F.lit(" INGREDIENTS: "),
                                              "Cleaned_Ingredients", F.lit(" INSTRUCTIONS: "), "Instructions")))
    def cuts(n):
        m = round(n * sample_fraction)
        return [m, math.floor(m * train_fraction)]
    flagged, _ = with_cutoff_flags(rows.withColumn("_h", F.xxhash64(F.lit(seed), "recipe_id")), "_h",
                                   "recipe_id", cuts)
    return flagged.where(F.col("_below_0")).select(
        "recipe_id", "image_path", "Cleaned_Ingredients", "full_text",
        F.when(F.col("_below_1"), "train").otherwise("val").alias("split"))


def prepare_small_caption_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return small_caption_set(read_catalog(spark, tables_dir, TEXT_COLUMNS + ["Image_Name"]), _files(spark, tables_dir))


# Part of the stored set's location: bump it when the set's rows change.
PREPARED_SET_LAYOUT = "small-caption-v3:seed=small-caption"


def prepared_set_location(spark: SparkSession, tables_dir: str) -> str:
    """Where the set made from this folder's tables lies; changed files give a new place."""
    files = [file_versions(spark, f"{tables_dir}/{name}.parquet") for name in ("recipes", "image_files")]
    digest = hashlib.sha1(f"{PREPARED_SET_LAYOUT}|{tables_dir}|{files}".encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/larder-prepared-sets/small-caption-{digest}"


def resume_prepared_set(spark: SparkSession, tables_dir: str, target_path: str) -> DataFrame:
    """The compact captioning set, materialised once at ``target_path`` and reused.

    A copy without its completion marker (a run that stopped midway) is
    rebuilt, never read.
    """
    return store.materialize(spark, target_path,
                             lambda: prepare_small_caption_set_query(spark, tables_dir))


def write_small_caption_set(spark: SparkSession, catalog_path: str, photo_store_path: str,
                            out_path: str) -> DataFrame:
    """Job: materialise the compact captioning set from a catalog table and a
    photo-store listing at ``out_path`` (reused when complete)."""
    def build():
        catalog = store.read_keyed_table(spark, catalog_path, *RECIPE_VERSIONS)
        files = spark.read.parquet(photo_store_path).select("path", "file_name")
        return small_caption_set(catalog, files)
    return store.materialize(spark, out_path, build)


def resume_prepared_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_prepared_set(spark, tables_dir, prepared_set_location(spark, tables_dir))


# ---------------------------------------------------------------------------
# Photo classifier set

def classifier_set(export: DataFrame, files: DataFrame, seed: str = "classifier-set"):
    """Return ``(rows, labels)``: kept recipes with label and split, and the
    label dictionary. Raises when columns are missing or nothing is kept."""
    catalog = cat.current_catalog(cat.conform_schema(export))
    filled = cat.fill_placeholders(catalog).where(F.col("Image_Name").isNotNull())
    kept = filled.join(img.resolve_images(filled, files, img.CLASSIFIER_EXTENSIONS), "recipe_id")
    kept = kept.select("recipe_id", "Title", "image_path").checkpoint(eager=True)
    if kept.limit(1).count() == 0:
        raise ValueError("no recipe has a matching photo")
    labels = models.encode_labels(kept)
    labelled = kept.join(labels, "Title")
    split = sampling.split_stratified(labelled, "label", seed=seed)
    return split.select("recipe_id", "Title", "image_path", "label", "split"), labels


def prepare_classifier_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = classifier_set(load(spark, tables_dir, "recipes"), _files(spark, tables_dir))
    return rows


def write_classifier_set(spark: SparkSession, export_path: str, photo_store_path: str, out_path: str) -> None:
    """Job: write ``<out>/labels`` and ``<out>/sets/split=train|val``."""
    rows, labels = classifier_set(spark.read.parquet(export_path),
                                  spark.read.parquet(photo_store_path).select("path", "file_name"))
    labels.write.parquet(f"{out_path}/labels")
    rows.write.partitionBy("split").parquet(f"{out_path}/sets")


# ---------------------------------------------------------------------------
# Token encodings

def tokenize_training_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.tokenize_texts(read_catalog(spark, tables_dir, TEXT_COLUMNS), load(spark, tables_dir, "vocabulary"))


def write_tokenized_set(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Job: write the encoded catalog as Parquet."""
    tokenize_training_set_query(spark, tables_dir).write.parquet(out_path)


# Expected-result SQL (DuckDB) for the ordered split.

ORDERED_SPLIT_SQL = f"""WITH {CATALOG_CTE}
SELECT recipe_id, CASE WHEN row_number() OVER (ORDER BY recipe_id) - 1 < floor(0.8 * count(*) OVER ())
                       THEN 'train' ELSE 'val' END AS split
FROM catalog"""

"""The recipe catalog: current versions, schema checks, null handling, profile.

The raw export repeats recipes: exact copies, and revisions with a newer
``updated_at``. The catalog keeps, per ``recipe_id``, the row with the greatest
``updated_at``. It is one aggregate, shuffled by ``recipe_id``, whose partial
(map-side) step already collapses copies inside each input split; callers
select only the columns they need first, so the shuffle carries nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import text as tx

REQUIRED_TEXT_COLUMNS = ["Title", "Ingredients", "Instructions"]

PLACEHOLDERS = {
    "Title": "No title available",
    "Ingredients": "No ingredients available",
    "Instructions": "No instructions available",
}


def current_catalog(recipes: DataFrame, key: str = "recipe_id",
                    version: str = "updated_at") -> DataFrame:
    """One row per key: the version with the greatest ``version`` value.

    Rows equal in key and version are copies, so the choice among them does
    not matter; ``max`` over a struct led by the version makes it deterministic.
    """
    others = [c for c in recipes.columns if c not in (key, version)]
    newest = recipes.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return newest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c)
                           for c in recipes.columns])


def conform_schema(df: DataFrame) -> DataFrame:
    """Check and normalise the export's columns.

    Header names are trimmed; Title, Ingredients and Instructions must be
    present and some column must contain "image" (any case). That column is
    renamed ``Image_Name`` when no column has that exact name. Raises
    ``ValueError`` before any data is read when a column is missing.
    """
    trimmed = [c.strip() for c in df.columns]
    if trimmed != df.columns:
        df = df.toDF(*trimmed)
    missing = [c for c in REQUIRED_TEXT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"recipe export lacks required columns: {missing}")
    image_cols = [c for c in df.columns if "image" in c.lower()]
    if not image_cols:
        raise ValueError("recipe export has no column whose name contains 'image'")
    if "Image_Name" not in df.columns:
        df = df.withColumnRenamed(image_cols[0], "Image_Name")
    return df


def drop_incomplete(catalog: DataFrame,
                    columns=("Title", "Ingredients", "Instructions", "Image_Name")) -> DataFrame:
    """Keep rows with no null in ``columns``; blank text counts as present."""
    return catalog.dropna(subset=list(columns))


def fill_placeholders(catalog: DataFrame) -> DataFrame:
    """Replace null Title, Ingredients and Instructions with readable text."""
    return catalog.fillna(PLACEHOLDERS)


def clean_text(catalog: DataFrame) -> DataFrame:
    """``Cleaned_Ingredients`` without symbols; instructions with white space collapsed."""
    return catalog.select(
        "recipe_id",
        tx.clean_ingredients("Ingredients").alias("Cleaned_Ingredients"),
        tx.collapse_whitespace("Instructions").alias("Instructions"))


def filter_min_length(cleaned: DataFrame, min_ingredients: int = 10,
                      min_instructions: int = 20) -> DataFrame:
    """Keep rows whose cleaned ingredients and instructions are long enough."""
    return cleaned.where((F.length("Cleaned_Ingredients") > min_ingredients)
                         & (F.length("Instructions") > min_instructions))


PROFILED_COLUMNS = ["Title", "Ingredients", "Instructions", "Image_Name", "Calories",
                    "Protein", "Carbs", "Fat", "Difficulty"]


def profile_counts(recipes: DataFrame, catalog: DataFrame, with_image: DataFrame) -> DataFrame:
    """Row counts per preparation stage, null counts and distinct titles.

    The catalog-level counts (nulls, distinct titles, complete and long-enough
    rows) come from one aggregate over the catalog; the raw row count and the
    rows with a photo are counted separately. The results are stacked into
    ``(metric, value)`` rows.
    """
    complete = F.col("Title").isNotNull() & F.col("Ingredients").isNotNull() & \
        F.col("Instructions").isNotNull() & F.col("Image_Name").isNotNull()
    long_enough = (F.length(tx.clean_ingredients("Ingredients")) > 10) & \
        (F.length(tx.collapse_whitespace("Instructions")) > 20)
    catalog_stats = catalog.agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PROFILED_COLUMNS],
        F.count_distinct("Title").alias("distinct_titles"),
        F.count_if(complete).alias("complete"),
        F.count_if(F.coalesce(long_enough, F.lit(False))).alias("long_enough"))
    raw = recipes.agg(F.count(F.lit(1)).alias("value")).select(F.lit("raw_rows").alias("metric"), "value")
    stacked = catalog_stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value"))
        for c in catalog_stats.columns])).alias("m")).select("m.*")
    photos = with_image.agg(F.count(F.lit(1)).alias("value")).select(F.lit("with_image").alias("metric"), "value")
    return raw.unionByName(stacked).unionByName(photos).select("metric", F.col("value").cast("long"))

"""Catalog jobs: ingest, clean, parse, rank ingredients, estimate times, profile.

Each ``*_query(spark, tables_dir)`` reads the raw tables of a tables folder and
returns the job's result as a lazy DataFrame; ``write_*`` functions and
:mod:`larder.cli` turn them into jobs that write their reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators import catalog as cat
from larder.operators import ingredients as ing
from larder.sources.tables import RECIPE_VERSIONS, load


TEXT_COLUMNS = ["Title", "Ingredients", "Instructions"]
MACRO_COLUMNS = ["source_file", "Calories", "Protein", "Carbs", "Fat"]


def read_catalog(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current version of every recipe in the raw export.

    ``columns`` limits the result to ``recipe_id`` plus those columns. They are
    selected before the per-recipe aggregate, so the shuffle carries only what
    the job needs (copies are identical and ``updated_at`` picks the version,
    so the values are those of the full rows). An empty list gives the ids.
    """
    recipes = cat.conform_schema(load(spark, tables_dir, "recipes"))
    if columns is None:
        return cat.current_catalog(recipes)
    if not columns:
        return recipes.select("recipe_id").distinct()
    wanted = [c for c in columns if c not in ("recipe_id", "updated_at")]
    newest = cat.current_catalog(recipes.select("recipe_id", *wanted, "updated_at"))
    return newest if "updated_at" in columns else newest.drop("updated_at")


def parse_ingredients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.parsed_ingredients(read_catalog(spark, tables_dir, ["Ingredients"]))


def top_ingredients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.top_ingredients(ing.parsed_ingredients(read_catalog(spark, tables_dir, ["Ingredients"])))


def approx_top_ingredients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.approx_top_ingredients(ing.parsed_ingredients(read_catalog(spark, tables_dir, ["Ingredients"])))


def approx_title_count(catalog: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null titles, compared exactly."""
    return catalog.agg(F.approx_count_distinct("Title", rsd=relative_error).cast("long")
                       .alias("n_titles"))


def approx_title_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_title_count(read_catalog(spark, tables_dir, ["Title"]))


def clean_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_text(read_catalog(spark, tables_dir, ["Ingredients", "Instructions"]))


def filter_min_length_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.filter_min_length(cat.clean_text(read_catalog(spark, tables_dir, ["Ingredients", "Instructions"])))


def drop_incomplete_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.drop_incomplete(read_catalog(spark, tables_dir))


def fill_placeholders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.fill_placeholders(read_catalog(spark, tables_dir))


def compose_texts(catalog: DataFrame) -> DataFrame:
    """Newline and single-line forms of the marked recipe text."""
    return catalog.select(
        "recipe_id",
        tx.compose_text("Title", "Ingredients", "Instructions", "\n").alias("text_newline"),
        tx.compose_text("Title", "Ingredients", "Instructions", " ").alias("text_space"))


def compose_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compose_texts(read_catalog(spark, tables_dir, TEXT_COLUMNS))


def decode_ingredient_lists(catalog: DataFrame) -> DataFrame:
    """Decoded list literals, with the raw text kept beside them."""
    decoded = tx.decode_list_literal("Ingredients")
    return catalog.select("recipe_id", decoded.items.alias("items"),
                          decoded.decoded.alias("decoded"), F.col("Ingredients").alias("raw"))


def decode_ingredient_lists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ingredient_lists(read_catalog(spark, tables_dir, ["Ingredients"]))


def estimate_times(catalog: DataFrame) -> DataFrame:
    """Prep, cook and total minutes for every recipe."""
    prep = tx.prep_minutes("Instructions")
    cook = tx.cook_minutes("Instructions")
    base = tx.base_minutes("Difficulty")
    return catalog.select(
        "recipe_id", "Title", prep.alias("prep_minutes"), cook.alias("cook_minutes"),
        (prep.cast("long") + cook + base.cast("long")).alias("total_minutes"))


def cooking_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimate_times(read_catalog(spark, tables_dir, ["Title", "Instructions", "Difficulty"]))


def write_text_report(lines: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write one text record per result row (column ``line``), to the new folder ``path``."""
    out = lines.orderBy(*order_by) if order_by else lines
    out.select("line").write.text(path)


def top_ingredients_report_lines(top: DataFrame) -> DataFrame:
    return top.select("rank", F.format_string(
        "%d. %s: %d occurrences in %d recipes", "rank", "ingredient", "n_occurrences",
        "n_recipes").alias("line"))


def write_top_ingredients_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Job: rank the 25 most frequent ingredients and write them as text."""
    top = top_ingredients_query(spark, tables_dir)
    write_text_report(top_ingredients_report_lines(top).coalesce(1), out_path, ["rank"])


def cooking_time_report_lines(times: DataFrame) -> DataFrame:
    return times.select("recipe_id", F.format_string(
        "%d\t%s\tprep %d min\tcook %d min\ttotal %d min", "recipe_id",
        F.coalesce("Title", F.lit("")), "prep_minutes", "cook_minutes",
        "total_minutes").alias("line"))


def write_cooking_time_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Job: estimate times for every recipe and write one line per recipe."""
    write_text_report(cooking_time_report_lines(cooking_time_query(spark, tables_dir)), out_path)


# ---------------------------------------------------------------------------
# Ingest, labels, profile and display cards

def ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog the ingest job writes: newest version of every recipe."""
    return read_catalog(spark, tables_dir)


def ingest_stats(export: DataFrame) -> DataFrame:
    """Input rows, exact copies and superseded versions of a raw export.

    Both levels of counting run inside one hash partitioning by recipe_id.
    """
    per_version = (export.select("recipe_id", "updated_at").repartition("recipe_id")
                   .groupBy("recipe_id", "updated_at").agg(F.count(F.lit(1)).alias("n")))
    per_recipe = per_version.groupBy("recipe_id").agg(F.sum("n").alias("rows"),
                                                      F.count(F.lit(1)).alias("versions"))
    return per_recipe.agg(
        F.sum("rows").alias("input_rows"),
        (F.sum("rows") - F.sum("versions")).alias("exact_copies"),
        (F.sum("versions") - F.count(F.lit(1))).alias("superseded_versions"),
        F.count(F.lit(1)).alias("catalog_rows"))


def run_ingest(spark: SparkSession, export_path: str, catalog_path: str, fmt: str = "parquet") -> dict:
    """Job: check the export's columns, then write its current catalog; a catalog that is there already takes its newer versions.

    Fails before writing anything when a required column is missing. Returns
    the ingest statistics (input rows, exact copies, superseded versions).
    """
    from larder.sources import store
    from larder.sources.csv import apply_types, read_export_csv
    if fmt == "csv":
        export = apply_types(cat.conform_schema(read_export_csv(spark, export_path)))
    else:
        export = cat.conform_schema(spark.read.format(fmt).load(export_path))
    stats = ingest_stats(export).first().asDict()
    store.merge_into(spark, catalog_path, export, *RECIPE_VERSIONS)
    return stats


def card_title():
    """First line of a display card."""
    return F.concat(F.lit("Recipe: "), F.coalesce("Title", F.lit(cat.PLACEHOLDERS["Title"])))


def card_body():
    """What follows a card's title, from Ingredients and Instructions."""
    decoded = tx.decode_list_literal("Ingredients")
    bullets = F.array_join(F.transform(decoded.items, lambda x: F.concat(F.lit("• "), x)), "\n")
    ingredients = F.when(decoded.decoded, bullets).otherwise(
        F.coalesce("Ingredients", F.lit(cat.PLACEHOLDERS["Ingredients"])))
    steps = F.coalesce("Instructions", F.lit(cat.PLACEHOLDERS["Instructions"]))
    steps = F.when(F.length(steps) > 1000, F.concat(F.substring(steps, 1, 1000), F.lit("..."))).otherwise(steps)
    return F.concat(F.lit("\n\nINGREDIENTS:\n"), ingredients, F.lit("\n\nINSTRUCTIONS:\n"), steps)


def card_text():
    """The display card of a row with Title, Ingredients and Instructions."""
    return F.concat(card_title(), card_body())


def recipe_cards(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """A display card per recipe with its resolved photo path."""
    from larder.operators import images as img
    resolved = img.resolve_images(catalog, files)
    return catalog.join(resolved, "recipe_id", "left").select("recipe_id", "image_path", card_text().alias("card"))


def recipe_cards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipe_cards(read_catalog(spark, tables_dir, TEXT_COLUMNS + ["Image_Name"]),
                        load(spark, tables_dir, "image_files").select("path", "file_name"))


def encode_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larder.operators import models
    return models.encode_labels(read_catalog(spark, tables_dir, ["Title"]))


def profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per preparation stage, null counts and distinct titles."""
    from larder.operators import images as img
    recipes = load(spark, tables_dir, "recipes")
    catalog = cat.current_catalog(cat.conform_schema(recipes))
    files = load(spark, tables_dir, "image_files").select("path", "file_name")
    return cat.profile_counts(recipes, catalog, img.resolve_images(catalog, files))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the catalog queries return. The views
# are named after the tables of a tables folder.

# White space as Python sees it, in RE2 syntax.
WS_SQL = r"[\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"

CATALOG_CTE = """catalog AS (
  SELECT recipe_id, Title, Ingredients, Instructions, Image_Name, Calories, Protein, Carbs, Fat,
         Difficulty, source_file, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY updated_at DESC) AS rn FROM recipes)
  WHERE rn = 1)"""


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


_TERMS_SQL = "[" + ", ".join(f"'{t}'" for t in tx.PREPARATION_TERMS) + "]"
_UNITS_SQL = "|".join(tx.QUANTITY_UNITS)

PARSED_ITEMS_SQL = f"""list_filter(list_transform(list_filter(list_transform(
    string_split(translate(coalesce(Ingredients, ''), '''"', ''), ','),
    lambda x: lower({_strip_sql('x')})), lambda x: x <> '' AND NOT list_contains({_TERMS_SQL}, x)),
    lambda x: {_strip_sql(f"regexp_replace(x, '^[0-9]+(/[0-9]+)?{WS_SQL}*({_UNITS_SQL}){WS_SQL}*', '')")}),
    lambda x: x <> '' AND NOT list_contains({_TERMS_SQL}, x))"""

CURRENT_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

DROP_INCOMPLETE_SQL = f"""WITH {CATALOG_CTE} SELECT * FROM catalog
WHERE Title IS NOT NULL AND Ingredients IS NOT NULL AND Instructions IS NOT NULL AND Image_Name IS NOT NULL"""

FILL_PLACEHOLDERS_SQL = f"""WITH {CATALOG_CTE}
SELECT recipe_id, coalesce(Title, 'No title available') AS Title,
       coalesce(Ingredients, 'No ingredients available') AS Ingredients,
       coalesce(Instructions, 'No instructions available') AS Instructions,
       Image_Name, Calories, Protein, Carbs, Fat, Difficulty, source_file, updated_at
FROM catalog"""

COMPOSED_TEXT_SQL = f"""WITH {CATALOG_CTE}
SELECT recipe_id,
  'TITLE: ' || coalesce(Title, '') || chr(10) || 'INGREDIENTS: ' || coalesce(Ingredients, '') || chr(10)
    || 'INSTRUCTIONS: ' || coalesce(Instructions, '') AS text_newline,
  'TITLE: ' || coalesce(Title, '') || ' INGREDIENTS: ' || coalesce(Ingredients, '')
    || ' INSTRUCTIONS: ' || coalesce(Instructions, '') AS text_space
FROM catalog"""

_CLEANED_SQL = (r"regexp_replace(Ingredients, '[^\p{L}\p{N}_\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85},.\-]', '', 'g')")
_COLLAPSED_SQL = f"regexp_replace(Instructions, '{WS_SQL}+', ' ', 'g')"

CLEANED_TEXT_SQL = f"""WITH {CATALOG_CTE}
SELECT recipe_id, {_CLEANED_SQL} AS Cleaned_Ingredients, {_COLLAPSED_SQL} AS Instructions FROM catalog"""

LONG_ENOUGH_SQL = f"""WITH {CATALOG_CTE}, cleaned AS (
  SELECT recipe_id, {_CLEANED_SQL} AS Cleaned_Ingredients, {_COLLAPSED_SQL} AS Instructions FROM catalog)
SELECT * FROM cleaned WHERE length(Cleaned_Ingredients) > 10 AND length(Instructions) > 20"""

_TIME_RE_SQL = f"([0-9]+){WS_SQL}*(minute|hour)s?"

COOKING_TIMES_SQL = f"""WITH {CATALOG_CTE}, t AS (
  SELECT recipe_id, Title, Difficulty,
    CAST(greatest(5, 2 * len(list_filter(string_split(coalesce(Instructions, ''), '.'),
         lambda x: {_strip_sql('x')} <> ''))) AS INTEGER) AS prep,
    regexp_extract_all(lower(coalesce(Instructions, '')), '{_TIME_RE_SQL}', 1) AS nums,
    regexp_extract_all(lower(coalesce(Instructions, '')), '{_TIME_RE_SQL}', 2) AS units
  FROM catalog)
SELECT recipe_id, Title, prep AS prep_minutes,
  coalesce(list_sum(list_transform(generate_series(1, len(nums)),
    lambda i: CAST(nums[i] AS BIGINT) * CASE WHEN units[i] = 'hour' THEN 60 ELSE 1 END)), 0)::BIGINT AS cook_minutes,
  (prep + coalesce(list_sum(list_transform(generate_series(1, len(nums)),
    lambda i: CAST(nums[i] AS BIGINT) * CASE WHEN units[i] = 'hour' THEN 60 ELSE 1 END)), 0)
   + CASE lower(Difficulty) WHEN 'medium' THEN 20 WHEN 'hard' THEN 30 ELSE 10 END)::BIGINT AS total_minutes
FROM t"""

PARSED_INGREDIENTS_SQL = f"""WITH {CATALOG_CTE}
SELECT recipe_id, {PARSED_ITEMS_SQL} AS ingredients FROM catalog"""

TOP_INGREDIENTS_CTE = f"""parsed AS (SELECT recipe_id, {PARSED_ITEMS_SQL} AS items FROM catalog),
exploded AS (SELECT recipe_id, unnest(items) AS ingredient, unnest(generate_series(1, len(items))) AS pos
             FROM parsed),
agg AS (SELECT ingredient, count(*) AS n_occurrences, count(DISTINCT recipe_id) AS n_recipes,
               min(recipe_id) AS first_recipe FROM exploded GROUP BY ingredient),
firsts AS (SELECT e.ingredient, min(e.pos) AS first_pos FROM exploded e JOIN agg a
           ON e.ingredient = a.ingredient AND e.recipe_id = a.first_recipe GROUP BY e.ingredient),
top AS (SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, first_recipe, first_pos) AS INTEGER) AS rank,
               a.ingredient, n_occurrences, n_recipes
        FROM agg a JOIN firsts f ON a.ingredient = f.ingredient
        ORDER BY rank LIMIT 25)"""

TOP_INGREDIENTS_SQL = f"""WITH {CATALOG_CTE}, {TOP_INGREDIENTS_CTE}
SELECT rank, ingredient, n_occurrences, n_recipes FROM top"""

TITLE_LABELS_SQL = f"""WITH {CATALOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY Title) - 1 AS INTEGER) AS label, Title
FROM (SELECT DISTINCT Title FROM catalog WHERE Title IS NOT NULL)"""

RECIPE_PROFILE_SQL = f"""WITH {CATALOG_CTE},
files AS (SELECT DISTINCT file_name FROM image_files),
resolved AS (SELECT DISTINCT c.recipe_id FROM catalog c JOIN files f
             ON f.file_name IN (c.Image_Name || '.jpg', c.Image_Name || '.jpeg', c.Image_Name || '.png')),
cleaned AS (SELECT {_CLEANED_SQL} AS ci, {_COLLAPSED_SQL} AS ins FROM catalog)
SELECT 'raw_rows' AS metric, count(*)::BIGINT AS value FROM recipes
UNION ALL SELECT 'catalog_rows', count(*) FROM catalog
UNION ALL SELECT 'null_Title', count(*) FILTER (WHERE Title IS NULL) FROM catalog
UNION ALL SELECT 'null_Ingredients', count(*) FILTER (WHERE Ingredients IS NULL) FROM catalog
UNION ALL SELECT 'null_Instructions', count(*) FILTER (WHERE Instructions IS NULL) FROM catalog
UNION ALL SELECT 'null_Image_Name', count(*) FILTER (WHERE Image_Name IS NULL) FROM catalog
UNION ALL SELECT 'null_Calories', count(*) FILTER (WHERE Calories IS NULL) FROM catalog
UNION ALL SELECT 'null_Protein', count(*) FILTER (WHERE Protein IS NULL) FROM catalog
UNION ALL SELECT 'null_Carbs', count(*) FILTER (WHERE Carbs IS NULL) FROM catalog
UNION ALL SELECT 'null_Fat', count(*) FILTER (WHERE Fat IS NULL) FROM catalog
UNION ALL SELECT 'null_Difficulty', count(*) FILTER (WHERE Difficulty IS NULL) FROM catalog
UNION ALL SELECT 'distinct_titles', count(DISTINCT Title) FROM catalog
UNION ALL SELECT 'with_image', count(*) FROM resolved
UNION ALL SELECT 'complete', count(*) FROM catalog WHERE Title IS NOT NULL AND Ingredients IS NOT NULL
  AND Instructions IS NOT NULL AND Image_Name IS NOT NULL
UNION ALL SELECT 'long_enough', count(*) FROM cleaned WHERE length(ci) > 10 AND length(ins) > 20"""


def ingest_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts the ingest job reports for the raw export."""
    return ingest_stats(cat.conform_schema(load(spark, tables_dir, "recipes")))


INGEST_STATS_SQL = """WITH per_version AS (SELECT recipe_id, updated_at, count(*) AS n FROM recipes GROUP BY 1, 2),
per_recipe AS (SELECT recipe_id, sum(n) AS rows, count(*) AS versions FROM per_version GROUP BY 1)
SELECT CAST(sum(rows) AS BIGINT) AS input_rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_copies,
       CAST(sum(versions) - count(*) AS BIGINT) AS superseded_versions, count(*) AS catalog_rows FROM per_recipe"""

"""Evaluation and inference post-processing jobs over the generations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text as tx
from larder.operators import generations as gen
from larder.operators import images as img
from larder.operators import inference
from larder.operators import metrics
from larder.operators import models
from larder.plans.catalog import TEXT_COLUMNS, read_catalog
from larder.session import checkpointed
from larder.sources.tables import RECIPE_VERSIONS, load


def _generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "generations")


def enforce_titles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.enforce_titles(_generations(spark, tables_dir))


def dedupe_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.dedupe_generation_lines(_generations(spark, tables_dir))


def structure_recipes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.structure_recipes(_generations(spark, tables_dir), load(spark, tables_dir, "templates"))


def inference_postprocess_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gen.apply_fallbacks(_generations(spark, tables_dir), load(spark, tables_dir, "templates"))


def run_inference_postprocess(spark: SparkSession, generations_path: str, templates_path: str,
                              out_path: str) -> None:
    """Job: repair every generation and write ``<out>/results`` (Parquet) and
    ``<out>/text`` (one JSON record per generation)."""
    result = gen.apply_fallbacks(spark.read.parquet(generations_path), spark.read.parquet(templates_path))
    result = result.checkpoint(eager=True)
    result.write.parquet(f"{out_path}/results")
    result.select(F.to_json(F.struct("generation_id", "run_id", "is_fallback", "output")).alias("line")) \
        .write.text(f"{out_path}/text")


#: Prompts to compare where the caller names none.
PROMPTS = {"prose": "Describe the recipe for the dish in this photo.",
           "sections": "Generate a recipe. TITLE: INGREDIENTS: INSTRUCTIONS:",
           "title": "TITLE:"}


def compare_prompts(pixels: DataFrame, files: DataFrame, catalog: DataFrame, prompts: dict[str, str],
                    make_generator=inference.colour_captioner) -> DataFrame:
    """Generate a text for every photo under each prompt and grade it against the recipes with that photo.

    One row per prompt: ``run_id`` (its name), ``prompt``, ``n_photos``, ``n_failed``,
    then the scores over the ``n`` pairs of a text and a recipe. Failed photos count as empty text.
    """
    texts = checkpointed(inference.generate_for_prompts(pixels, make_generator, prompts).withColumnsRenamed(
        {"preset": "run_id", "image_id": "generation_id"}))
    counts = texts.groupBy("run_id").agg(F.count("*").alias("n_photos"), F.count("error").alias("n_failed"))
    generations = texts.join(img.resolve_images(catalog, files), "image_path")
    scores = metrics.score_summary(metrics.pair_scores(metrics.graded_pairs(generations, catalog)))
    named = pixels.sparkSession.createDataFrame(list(prompts.items()), "run_id string, prompt string")
    return named.join(counts, "run_id", "left").fillna(0, ["n_photos", "n_failed"]).join(scores, "run_id", "left")


def compare_prompts_query(spark: SparkSession, tables_dir: str, prompts: dict[str, str] | None = None) -> DataFrame:
    files = load(spark, tables_dir, "image_files").select("path", "file_name")
    return compare_prompts(load(spark, tables_dir, "pixels"), files, read_catalog(spark, tables_dir, TEXT_COLUMNS + ["Image_Name"]),
                           prompts or PROMPTS)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.graded_pairs(_generations(spark, tables_dir), read_catalog(spark, tables_dir, TEXT_COLUMNS))


def bleu4_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir).select("generation_id", metrics.bleu4_udf("graded", "truth").alias("bleu4"))


def rouge_l_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir).select("generation_id",
                                            metrics.rouge_l_udf("graded", "truth").alias("rouge_l"))


def meteor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir).select("generation_id", metrics.meteor_udf("graded", "truth").alias("meteor"))


def score_generation_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.score_summary(metrics.pair_scores(_pairs(spark, tables_dir)))


def compare_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_runs(metrics.pair_scores(_pairs(spark, tables_dir)))


def write_score_report(spark: SparkSession, generations_path: str, catalog_path: str, out_path: str) -> None:
    """Job: grade every run and write one report line per run."""
    from larder.sources.store import read_keyed_table
    pairs = metrics.graded_pairs(spark.read.parquet(generations_path), read_keyed_table(spark, catalog_path, *RECIPE_VERSIONS))
    summary = metrics.score_summary(metrics.pair_scores(pairs))
    summary.select(F.format_string(
        "%s\tn=%d\tBLEU-4=%.6f\tROUGE-L=%.6f\tMETEOR=%.6f\ttitle F1=%.6f\terror rate=%.2f%%",
        "run_id", "n", "bleu4", "rouge_l", "meteor", "title_f1", "error_rate").alias("line")) \
        .coalesce(1).write.text(out_path)


def title_presence_f1_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.title_presence_f1(_pairs(spark, tables_dir))


def format_error_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.format_error_rate(_generations(spark, tables_dir))


def unigram_logprobs(catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add-one smoothed unigram log-probabilities fitted on the whole recipe texts.

    A simple caption language model: every vocabulary token gets
    ``ln((count + 1) / (total + V))``; unknown words count for the unknown token.
    """
    text = tx.compose_text("Title", "Ingredients", "Instructions", "\n")
    words = catalog.select(F.explode(F.split(text, tx.WS + "+", -1)).alias("token")).where("token != ''")
    counts = (words.groupBy("token").count().join(vocabulary.select("token", "token_id"), "token", "left")
              .groupBy(F.coalesce("token_id", F.lit(models.UNKNOWN_TOKEN_ID)).alias("token_id")).agg(F.sum("count").alias("count")))
    vocab = vocabulary.select("token_id").join(counts, "token_id", "left").fillna(0, ["count"])
    denominator = vocab.agg(F.sum("count") + F.count(F.lit(1))).scalar()
    return vocab.select("token_id", F.log((F.col("count") + 1) / denominator).alias("logprob"))


def perplexity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: mean perplexity of the first 400 tokens of the ground-truth
    recipes, under a unigram model of the catalog's whole texts."""
    catalog = read_catalog(spark, tables_dir, TEXT_COLUMNS)
    vocabulary = load(spark, tables_dir, "vocabulary")
    encoded = models.tokenize_texts(catalog, vocabulary, max_len=400).select(
        "recipe_id", F.slice("input_ids", 1, F.aggregate("attention_mask", F.lit(0), lambda a, x: a + x))
        .alias("ids"))
    return metrics.perplexity(_pairs(spark, tables_dir), encoded, unigram_logprobs(catalog, vocabulary), max_tokens=400)


# Expected-result SQL (DuckDB) for the marker and line checks.
MARKER_ERROR_RATE_SQL = """WITH e AS (SELECT run_id,
    CASE WHEN contains(coalesce(text, ''), 'TITLE:') AND contains(coalesce(text, ''), 'INGREDIENTS:')
         AND contains(coalesce(text, ''), 'INSTRUCTIONS:') THEN 0 ELSE 1 END AS bad FROM generations)
SELECT run_id, count(*) AS n, CAST(sum(bad) AS BIGINT) AS n_errors,
  100.0::DOUBLE * CAST(sum(bad) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate
FROM e GROUP BY run_id"""

_WS = r"[\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"

DEDUPED_LINES_SQL = f"""WITH g AS (SELECT generation_id,
    lower(regexp_extract(coalesce(image_path, ''), '([^/]*)$', 1)) AS name,
    string_split(coalesce(text, ''), chr(10)) AS l FROM generations)
SELECT generation_id, list_filter(l, lambda x, i:
    regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') <> ''
    AND NOT (contains(lower(x), 'baking sheet') AND NOT (contains(name, 'turkey') OR contains(name, 'pork')
             OR contains(name, 'shrimp')))
    AND list_position(l, x) = i) AS lines
FROM g"""

_TITLED_CTE = f"""g AS (SELECT generation_id, run_id, recipe_id, text, error,
    regexp_extract(coalesce(image_path, ''), '([^/]*)$', 1) AS fname FROM generations),
s AS (SELECT *, replace(regexp_replace(fname, '^(\\.*[^.].*)\\.[^.]*$', '\\1'), '_', ' ') AS stem FROM g),
c AS (SELECT *, string_split(stem, '') AS ch FROM s),
t AS (SELECT *, array_to_string(list_transform(ch, lambda x, i: CASE WHEN regexp_matches(x, '^\\p{{L}}$')
        THEN CASE WHEN i = 1 OR NOT regexp_matches(ch[i - 1], '^\\p{{L}}$') THEN upper(x) ELSE lower(x) END
        ELSE x END), '') AS title FROM c),
titled AS (SELECT generation_id, run_id, recipe_id, error, text AS raw, CASE WHEN error IS NOT NULL THEN text
    WHEN starts_with(regexp_replace(coalesce(text, ''), '^{_WS}+', ''), 'TITLE:') THEN coalesce(text, '')
    ELSE 'TITLE: ' || title || chr(10) || coalesce(text, '') END AS text FROM t)"""

ENFORCED_TITLES_SQL = f"WITH {_TITLED_CTE} SELECT generation_id, text FROM titled"

TITLE_PRESENCE_SQL = f"""WITH {_TITLED_CTE},
catalog_ids AS (SELECT DISTINCT recipe_id FROM recipes),
graded AS (SELECT t.run_id, CASE WHEN t.error IS NOT NULL OR t.raw IS NULL THEN '' ELSE t.text END AS g
           FROM titled t JOIN catalog_ids c USING (recipe_id)),
flags AS (SELECT run_id, CASE WHEN starts_with(regexp_replace(g, '^{_WS}+', ''), 'TITLE:') THEN 1 ELSE 0 END AS t
          FROM graded)
SELECT run_id, count(*) AS n, sum(t)::BIGINT AS n_title,
  2.0::DOUBLE * CAST(sum(t) AS DOUBLE) / CAST(count(*) + sum(t) AS DOUBLE) AS title_f1
FROM flags GROUP BY run_id"""

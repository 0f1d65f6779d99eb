"""Command line for the jobs that write tables and reports.

Usage: ``python -m larder.cli <job> <arguments...>``; ``--help`` lists the jobs.
"""

from __future__ import annotations

import argparse
import json

from larder.session import build_session


def _jobs(continuous: bool = False):
    from larder.plans import (caption_sets, catalog, evaluation, images, matching, meals, photo_classifier, text_model,
                              training_log, training_sets)
    from larder.sources import store
    from larder.sources.tables import RECIPE_VERSIONS
    from larder.streaming import jobs as streams
    from larder.streaming import photo_lookup

    def merge(spark, updates_path, catalog_path):
        store.merge_into(spark, catalog_path, spark.read.parquet(updates_path), *RECIPE_VERSIONS)

    once = not continuous

    def stream_catalog(spark, source, catalog_path, checkpoint):
        streams.start_catalog_upsert(spark, source, catalog_path, checkpoint, once=once).awaitTermination()

    def stream_training(spark, source, table, checkpoint):
        streams.start_training_monitor(spark, source, table, checkpoint, once=once).awaitTermination()

    def stream_generations(spark, source, table, checkpoint):
        streams.start_generation_monitor(spark, source, table, checkpoint, once=once).awaitTermination()

    def stream_photos(spark, source, model, catalog_path, table, checkpoint):
        recipes = store.read_keyed_table(spark, catalog_path, *RECIPE_VERSIONS)
        photo_lookup.start_photo_lookup(spark, source, model, recipes, table, checkpoint, once=once).awaitTermination()

    def ingest_csv(spark, export_path, catalog_path):
        return catalog.run_ingest(spark, export_path, catalog_path, fmt="csv")

    return {
        "ingest": (catalog.run_ingest, "export_path catalog_path"),
        "ingest-csv": (ingest_csv, "export_path catalog_path"),
        "merge": (merge, "updates_path catalog_path"),
        "stream-catalog": (stream_catalog, "source_path catalog_path checkpoint_path"),
        "top-ingredients": (catalog.write_top_ingredients_report, "tables_dir out_path"),
        "cooking-times": (catalog.write_cooking_time_report, "tables_dir out_path"),
        "pantry": (matching.write_pantry_suggestions_report, "tables_dir out_path"),
        "similar": (matching.write_similar_recipes_report, "tables_dir out_path"),
        "pantry-reports": (matching.write_pantry_reports, "tables_dir out_path"),
        "similarity-reports": (matching.write_similarity_reports, "tables_dir out_path"),
        "meal-plans": (meals.write_meal_plan_report, "tables_dir out_path"),
        "caption-set": (training_sets.write_caption_training_set, "catalog_path photo_store_path out_path"),
        "classifier-set": (training_sets.write_classifier_set, "export_path photo_store_path out_path"),
        "small-caption-set": (training_sets.write_small_caption_set, "catalog_path photo_store_path out_path"),
        "tokenize": (training_sets.write_tokenized_set, "tables_dir out_path"),
        "finetune-set": (caption_sets.write_finetune_set, "tables_dir out_path"),
        "evaluation-set": (caption_sets.write_evaluation_set, "tables_dir out_path"),
        "held-out-perplexity": (text_model.write_held_out_perplexity, "tables_dir model_path out_path"),
        "photo-deliveries": (images.load_photo_deliveries, "archives_path store_path quarantine_path"),
        "photo-classifier": (photo_classifier.run_photo_classifier, "photos_path model_path out_path"),
        "stream-photos": (stream_photos, "source_path model_path catalog_path table_path checkpoint_path"),
        "epoch-metrics": (training_log.write_epoch_metrics, "log_path out_path"),
        "stream-training": (stream_training, "source_path table_path checkpoint_path"),
        "stream-generations": (stream_generations, "source_path table_path checkpoint_path"),
        "score-run": (evaluation.write_score_report, "generations_path catalog_path out_path"),
        "postprocess": (evaluation.run_inference_postprocess, "generations_path templates_path out_path"),
    }


def main(argv=None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="larder", description="Run a larder job.")
    parser.add_argument("--continuous", action="store_true",
                        help="keep streaming jobs running (default: process what is available, then stop)")
    parser.add_argument("job", choices=sorted(jobs), help="; ".join(f"{k}: {v[1]}" for k, v in sorted(jobs.items())))
    parser.add_argument("args", nargs="*")
    parser.add_argument("--master", default=None)
    ns = parser.parse_args(argv)
    jobs = _jobs(ns.continuous)
    fn, signature = jobs[ns.job]
    expected = signature.split()
    if len(ns.args) != len(expected):
        parser.error(f"{ns.job} takes: {signature}")
    spark = build_session(master=ns.master)
    result = fn(spark, *ns.args)
    if isinstance(result, dict):
        print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()

"""Jobs around the photo classifier that is trained from decoded photos."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from larder.operators.photo_network import fit_network, name_dishes, split_photos
from larder.session import checkpoint_root, file_versions, path_exists, rename_path
from larder.sources.tables import load, table_path

# Part of the saved network's location: bump it when the network or its input changes.
NETWORK_LAYOUT = "photo-network-v1"


def load_network(spark: SparkSession, model_path: str) -> PipelineModel:
    """The best epoch's network with its label dictionary."""
    return PipelineModel.load(f"{model_path}/network")


def train_photo_classifier(photos: DataFrame, model_path: str) -> DataFrame:
    """Train on ``photos``, save the model and name the dish on every sound photo.

    ``<model>/network`` holds the best epoch's network and its dishes,
    ``<model>/epochs`` loss and accuracy for each epoch and split. They appear
    together when training is done. A model that is there already stands, and
    names the dishes.
    """
    spark = photos.sparkSession
    rows = split_photos(photos)
    network, epochs = fit_network(rows)
    draft = f"{model_path}-draft-{uuid.uuid4().hex}"
    network.save(f"{draft}/network")
    epochs.coalesce(1).write.parquet(f"{draft}/epochs")
    rename_path(spark, draft, model_path)
    return name_dishes(rows, load_network(spark, model_path)).select("photo_id", "split", "dish", "predicted", "confidence")


def run_photo_classifier(spark: SparkSession, photos_path: str, model_path: str, out_path: str) -> None:
    """Job: train on a table of photos, save the model to a new folder and write the dish of every photo."""
    if path_exists(spark, model_path):
        raise FileExistsError(f"{model_path} already holds a model")
    train_photo_classifier(spark.read.parquet(photos_path), model_path).write.parquet(out_path)


def network_location(spark: SparkSession, tables_dir: str) -> str:
    """Where the network trained on this folder's photos lies; changed files give a new place."""
    files = file_versions(spark, table_path(tables_dir, "dish_photos"))
    digest = hashlib.sha1(f"{NETWORK_LAYOUT}|{tables_dir}|{files}".encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/larder-models/photo-network-{digest}"


def photo_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_photo_classifier(load(spark, tables_dir, "dish_photos"), network_location(spark, tables_dir))

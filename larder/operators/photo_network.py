"""A photo classifier with a hidden layer, trained with MLlib on small versions of the photos."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from larder.operators.images import decode_rgb
from larder.operators.photo_crops import resize_weights
from larder.operators.sampling import split_stratified
from larder.session import checkpointed, ship_package, spread_for_python

#: The network sees each photo as this many rows and columns of averaged colours.
GRID_SIDE = 8
HIDDEN_UNITS = 64
MAX_EPOCHS = 20
PATIENCE = 5
#: Passes over all training photos in one epoch.
PASSES = 10
#: Training photos in one task.
PHOTOS_PER_TASK = 20_000


def photo_grid(photo: np.ndarray) -> np.ndarray:
    """The photo averaged to a small grid, as deviations from its own mean in units of its own spread."""
    down, across = (resize_weights(side, GRID_SIDE) for side in photo.shape[:2])
    grid = np.einsum("or,rsc,ps->opc", down, photo.astype(np.float64), across, optimize=True).ravel()
    return (grid - grid.mean()) / max(grid.std(), 1.0)


def with_grids(photos: DataFrame) -> DataFrame:
    """Replace ``height, width, channels, data`` by ``grid`` (null for a bad photo) and ``error`` (why it is bad)."""
    ship_package(photos.sparkSession)
    names = [name for name in photos.columns if name not in ("height", "width", "channels", "data")]
    kinds = pa.schema([(name, to_arrow_type(photos.schema[name].dataType)) for name in names]
                      + [("grid", pa.list_(pa.float64())), ("error", pa.string())])

    def shrink(batches):
        for batch in batches:
            grids, errors = [], []
            for data, *shape in zip(*(batch.column(name) for name in ("data", "height", "width", "channels"))):
                photo, error = decode_rgb(data.as_py(), *(side.as_py() for side in shape))
                grids.append(None if error else photo_grid(photo))
                errors.append(error)
            yield pa.RecordBatch.from_arrays([*(batch.column(name).cast(kinds.field(name).type) for name in names),
                                              pa.array(grids, kinds.field("grid").type), pa.array(errors, pa.string())], schema=kinds)

    schema = ", ".join(f"`{name}` {photos.schema[name].dataType.simpleString()}" for name in names)
    return photos.mapInArrow(shrink, f"{schema}, grid array<double>, error string")


def split_photos(photos: DataFrame, seed: str = "photo-network") -> DataFrame:
    """Sound photos with ``features`` and ``split``: a fifth of each dish is 'val', the rest 'train'; without a dish, 'new'."""
    pixels = spread_for_python(photos.select("photo_id", "dish", "height", "width", "channels", "data"))
    sound = checkpointed(with_grids(pixels).where(F.col("error").isNull()).select(
        "photo_id", "dish", array_to_vector("grid").alias("features")))
    named = split_stratified(sound.where(F.col("dish").isNotNull()), "dish", seed=seed, key="photo_id")
    return named.unionByName(sound.where(F.col("dish").isNull()).withColumn("split", F.lit("new")))


def epoch_scores(scored: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean cross-entropy and accuracy for each split of ``scored`` (``split, label, prediction, probability``)."""
    chance = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    rows = scored.groupBy("split").agg(F.avg(-F.log(F.greatest(chance, F.lit(1e-15)))).alias("loss"),
                                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return {row.split: (row.loss, row.accuracy) for row in rows.collect()}


def keep_best(train_epoch, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE):
    """Call ``train_epoch(model)``, which returns ``(model, loss)``, until ``patience`` epochs in a row bring no new lowest loss.

    Returns the model of the epoch with the lowest loss, the first of equals.
    """
    model, best, lowest, waited = None, None, math.inf, 0
    for _ in range(max_epochs):
        model, loss = train_epoch(model)
        waited += 1
        if loss < lowest:  # false for NaN
            best, lowest, waited = model, loss, 0
        if waited == patience:
            break
    return model if best is None else best


def fit_network(photos: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Train on the 'train' rows of :func:`split_photos`; returns the best epoch's model and the scores of all epochs.

    The model holds its label dictionary and adds ``dish_index``, ``probability`` and
    ``predicted``. Scores are ``epoch, split, loss, accuracy``. Where no dish has enough
    photos for a 'val' row, the training loss decides. Fails below two dishes.
    """
    named = photos.where(F.col("dish").isNotNull())
    if named.select("dish").distinct().limit(2).count() < 2:
        raise ValueError("the classifier needs photos of at least two dishes")
    indexer = StringIndexer(inputCol="dish", outputCol="label", stringOrderType="alphabetAsc").fit(named)
    rows = checkpointed(indexer.transform(named).select("photo_id", "split", "label", "features"))
    train = rows.where(F.col("split") == "train")
    tasks = -(-train.count() // PHOTOS_PER_TASK)
    # a fixed order in fixed tasks, so that sums and with them the weights come out alike in every run
    train = checkpointed(train.repartition(tasks, "photo_id").sortWithinPartitions("photo_id"))
    trainer = MultilayerPerceptronClassifier(layers=[3 * GRID_SIDE ** 2, HIDDEN_UNITS, len(indexer.labels)],
                                             maxIter=PASSES, seed=seed, tol=1e-9)
    history = []

    def train_epoch(model):
        if model is not None:
            trainer.setInitialWeights(model.weights)
        model = trainer.fit(train)
        scores = epoch_scores(model.transform(rows))
        history.extend((len(history) // len(scores) + 1, split, *pair) for split, pair in sorted(scores.items()))
        return model, scores.get("val", scores["train"])[0]

    best = keep_best(train_epoch)
    best.setPredictionCol("dish_index")
    names = IndexToString(inputCol="dish_index", outputCol="predicted", labels=indexer.labels)
    scores = photos.sparkSession.createDataFrame(history, "epoch int, split string, loss double, accuracy double")
    return PipelineModel([best, names]), scores


def name_dishes(photos: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the most probable dish, and ``confidence``, its probability, to rows with ``features``."""
    named = model.transform(photos).withColumn("confidence", F.array_max(vector_to_array("probability")))
    return named.drop("features", "rawPrediction", "probability", "dish_index")

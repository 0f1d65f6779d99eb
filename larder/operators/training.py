"""Training-log rollups and epoch selection.

The batch log is the largest table. Its rows are shuffled by batch, so that a
run or an epoch with a large share of them is spread over all tasks. Epochs are
then summed up within each task before a second, small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH_KEY = ["run_id", "epoch", "split"]
BATCH_KEY = EPOCH_KEY + ["batch"]


def failed(loss) -> F.Column:
    """A batch fails when its loss is null, NaN or infinite."""
    c = F.col(loss) if isinstance(loss, str) else loss
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def latest_batches(log: DataFrame) -> DataFrame:
    """One row per batch: its latest logged row (exact copies collapse)."""
    newest = log.groupBy(*BATCH_KEY).agg(F.max(F.struct("logged_at", "loss", "accuracy")).alias("_v"))
    return newest.select(*BATCH_KEY, F.col("_v.loss").alias("loss"),
                         F.col("_v.accuracy").alias("accuracy"), F.col("_v.logged_at").alias("logged_at"))


def epoch_metrics(batches: DataFrame, *more: F.Column) -> DataFrame:
    """Per run, epoch and split: mean loss and accuracy of non-failed batches, and any other aggregates."""
    ok = ~failed("loss")
    return batches.groupBy(*EPOCH_KEY).agg(
        F.avg(F.when(ok, F.col("loss"))).alias("loss"),
        F.avg(F.when(ok, F.col("accuracy"))).alias("accuracy"),
        F.count_if(ok).alias("n_batches"),
        F.count_if(~ok).alias("n_failed"), *more)


def training_log_rollup(log: DataFrame) -> DataFrame:
    """Epoch metrics from a batch log with repeated and failed batches."""
    return epoch_metrics(latest_batches(log))


def select_epochs(rollup: DataFrame, patience: int = 5, val_split: str = "val") -> DataFrame:
    """Best epoch by validation loss and by accuracy, latest epoch, early stop.

    The early-stop counter resets when a validation loss is strictly below
    every earlier one and otherwise grows by one; ``stop_epoch`` is the first
    epoch where it reaches ``patience``.
    """
    latest = rollup.groupBy("run_id").agg(F.max("epoch").alias("latest_epoch"))
    val = rollup.where((F.col("split") == val_split) & F.col("loss").isNotNull())
    w = Window.partitionBy("run_id").orderBy("epoch")
    prior_best = F.min("loss").over(w.rowsBetween(Window.unboundedPreceding, -1))
    walked = val.withColumn("_improved", (prior_best.isNull() | (F.col("loss") < prior_best)).cast("int"))
    walked = walked.withColumn("_streak", F.sum("_improved").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    walked = walked.withColumn(
        "_count", F.row_number().over(Window.partitionBy("run_id", "_streak").orderBy("epoch")) - 1)
    best = walked.groupBy("run_id").agg(
        F.min(F.struct("loss", "epoch")).alias("_bl"),
        F.min(F.when(F.col("accuracy").isNotNull(),
                     F.struct((-F.col("accuracy")).alias("na"), F.col("epoch").alias("e")))).alias("_ba"),
        F.min(F.when(F.col("_count") >= patience, F.col("epoch"))).alias("stop_epoch"))
    return latest.join(best, "run_id", "left").select(
        "run_id", F.col("_bl.epoch").cast("int").alias("best_loss_epoch"),
        F.col("_bl.loss").alias("best_loss"), F.col("_ba.e").cast("int").alias("best_acc_epoch"),
        F.col("latest_epoch").cast("int"), F.col("stop_epoch").cast("int"))


def training_curves(rollup: DataFrame, splits=("train", "val")) -> DataFrame:
    """Per run and epoch: loss and accuracy of each split side by side.

    A pivot with the split values listed up front, so Spark needs no extra
    job to discover them; missing splits give nulls.
    """
    pivoted = rollup.groupBy("run_id", "epoch").pivot("split", list(splits)).agg(
        F.first("loss").alias("loss"), F.first("accuracy").alias("accuracy"))
    cols = []
    for s in splits:
        cols += [F.col(f"{s}_loss").alias(f"{s}_loss"), F.col(f"{s}_accuracy").alias(f"{s}_accuracy")]
    return pivoted.select("run_id", F.col("epoch").cast("int"), *cols)

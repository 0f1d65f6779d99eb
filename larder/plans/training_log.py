"""Training-log jobs: epoch rollup and epoch selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import training
from larder.sources.tables import load


def training_log_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.training_log_rollup(load(spark, tables_dir, "batch_losses"))


def select_epochs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.select_epochs(training_log_rollup_query(spark, tables_dir))


def training_curves_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.training_curves(training_log_rollup_query(spark, tables_dir))


def write_epoch_metrics(spark: SparkSession, log_path: str, out_path: str) -> None:
    """Job: roll a batch log up and write the epoch metrics table, by run."""
    training.training_log_rollup(spark.read.parquet(log_path)).write \
        .partitionBy("run_id").parquet(out_path)


# Expected-result SQL (DuckDB) for the rollup and the epoch selection.
EPOCH_METRICS_CTE = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY run_id, epoch, split, batch ORDER BY logged_at DESC, loss DESC, accuracy DESC) AS rn
  FROM batch_losses) WHERE rn = 1),
flagged AS (SELECT *, loss IS NULL OR isnan(loss) OR isinf(loss) AS failed FROM latest),
rollup AS (SELECT run_id, epoch, split, avg(loss) FILTER (WHERE NOT failed) AS loss,
    avg(accuracy) FILTER (WHERE NOT failed) AS accuracy, count(*) FILTER (WHERE NOT failed) AS n_batches,
    count(*) FILTER (WHERE failed) AS n_failed FROM flagged GROUP BY run_id, epoch, split)"""

EPOCH_METRICS_SQL = f"WITH {EPOCH_METRICS_CTE} SELECT * FROM rollup"

EPOCH_CHOICES_SQL = f"""WITH {EPOCH_METRICS_CTE},
val AS (SELECT * FROM rollup WHERE split = 'val' AND loss IS NOT NULL),
w AS (SELECT *, min(loss) OVER (PARTITION BY run_id ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM val),
w2 AS (SELECT *, sum(CASE WHEN prior IS NULL OR loss < prior THEN 1 ELSE 0 END) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS streak FROM w),
w3 AS (SELECT *, row_number() OVER (PARTITION BY run_id, streak ORDER BY epoch) - 1 AS cnt FROM w2),
best AS (SELECT run_id, first(epoch ORDER BY loss, epoch) AS best_loss_epoch, min(loss) AS best_loss,
    first(epoch ORDER BY accuracy DESC, epoch) FILTER (WHERE accuracy IS NOT NULL) AS best_acc_epoch,
    min(epoch) FILTER (WHERE cnt >= 5) AS stop_epoch FROM w3 GROUP BY run_id),
latest_epoch AS (SELECT run_id, max(epoch) AS latest_epoch FROM rollup GROUP BY run_id)
SELECT l.run_id, CAST(b.best_loss_epoch AS INTEGER) AS best_loss_epoch, b.best_loss,
  CAST(b.best_acc_epoch AS INTEGER) AS best_acc_epoch, CAST(l.latest_epoch AS INTEGER) AS latest_epoch,
  CAST(b.stop_epoch AS INTEGER) AS stop_epoch
FROM latest_epoch l LEFT JOIN best b USING (run_id)"""

TRAINING_CURVES_SQL = f"""WITH {EPOCH_METRICS_CTE}
SELECT run_id, CAST(epoch AS INTEGER) AS epoch,
  first(loss) FILTER (WHERE split = 'train') AS train_loss, first(accuracy) FILTER (WHERE split = 'train') AS train_accuracy,
  first(loss) FILTER (WHERE split = 'val') AS val_loss, first(accuracy) FILTER (WHERE split = 'val') AS val_accuracy
FROM rollup GROUP BY run_id, epoch"""

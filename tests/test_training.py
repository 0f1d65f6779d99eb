"""Hand-worked cases of the training log; all rows are made up."""

import datetime as dt

from larder.operators import training as tr

LOG = "run_id string, epoch int, split string, batch long, loss double, accuracy double, logged_at timestamp"


def minute(n):
    return dt.datetime(2024, 5, 1, 12, n, tzinfo=dt.timezone.utc)


def test_repeated_late_and_failed_batches(spark):
    nan, inf = float("nan"), float("inf")
    log = spark.createDataFrame([
        ("a", 1, "train", 1, 9.0, 0.1, minute(1)), ("a", 1, "train", 1, 1.0, 0.5, minute(5)),  # logged again after a restart
        ("a", 1, "train", 2, 3.0, None, minute(2)), ("a", 1, "train", 2, 3.0, None, minute(2)),  # an exact copy
        ("a", 1, "train", 3, nan, 0.9, minute(3)), ("a", 1, "train", 4, inf, 0.9, minute(3)), ("a", 1, "train", 5, None, 0.9, minute(3)),
        ("a", 1, "train", 6, 5.0, 0.7, minute(4)), ("a", 1, "train", 6, nan, 0.7, minute(6)),  # its latest row failed
        ("a", 1, "val", 1, nan, 0.5, minute(7))], LOG).repartition(4)
    found = {r.split: tuple(r)[3:] for r in tr.training_log_rollup(log).collect()}
    assert found == {"train": (2.0, 0.5, 2, 4), "val": (None, None, 0, 1)}


def rollup(spark, runs):
    rows = [(run, epoch, "val", loss, accuracy) for run, values in runs.items() for epoch, (loss, accuracy) in enumerate(values, 1)]
    rows += [("late", 9, "train", 1.0, None), ("no val", 2, "train", 1.0, 0.5)]
    return spark.createDataFrame(rows, "run_id string, epoch int, split string, loss double, accuracy double").repartition(3)


def test_early_stopping(spark):
    runs = {
        # an equal loss is no improvement: the fifth epoch in a row without one is the seventh
        "ties": [(3.0, 0.1), (2.0, 0.4), (2.0, 0.4), (2.5, 0.2), (2.0, 0.3), (2.1, 0.1), (2.2, None), (1.0, 0.2)],
        "late": [(5.0, None), (6.0, None), (6.0, None), (6.0, None), (6.0, None), (4.0, None), (4.5, None)],
        # the second epoch has no loss, so it isn't counted
        "gap": [(1.0, 0.5), (None, None), (2.0, 0.6), (2.0, 0.6), (2.0, 0.1), (2.0, 0.1), (1.5, 0.1)]}
    found = {r.run_id: tuple(r)[1:] for r in tr.select_epochs(rollup(spark, runs)).collect()}
    assert found == {"ties": (8, 1.0, 2, 8, 7), "late": (6, 4.0, None, 9, None), "gap": (1, 1.0, 3, 7, 7),
                     "no val": (None, None, None, 2, None)}

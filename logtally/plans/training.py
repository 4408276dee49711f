"""Queries over the labelled training file (``labelled_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import training as tr
from logtally.sources.tables import read_table, shared_work_dir
from logtally.sources.versions import read_version, write_version

LINES = "labelled_lines"
TUNING = "strength double, log_loss double, chosen boolean"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training lines as label and feature vector."""
    return tr.labelled_rows(_lines(spark, tables_dir))


def labelled_rows_rejects(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Training lines that cannot be used, with the first reason, kept in their
    own table at ``store_dir`` (a new version per run) and read back."""
    rows = tr.labelled_rejects(_lines(spark, tables_dir))
    root = store_dir or shared_work_dir(spark, "labelled_rejects")
    number = write_version(rows, root)
    return read_version(spark, root, rows.schema, number)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's part, train (70%) or test (30%), by an MD5 bucket."""
    return tr.train_test_split(labelled_rows(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_rows(spark, tables_dir)
    return rows.where(tr.split_part(F.col("line_no")) == F.lit("train"))


def logreg_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a logistic regression without intercept, fit on the train part."""
    model = tr.fit_logistic(training_rows(spark, tables_dir))
    return tr.weights_frame(spark, model)


def logreg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept, feature count, class count, threshold and part sizes of the model."""
    rows = labelled_rows(spark, tables_dir)
    parts = rows.select(tr.split_part(F.col("line_no")).alias("part"))
    sizes = parts.agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("part") == "test", 1)).alias("test_rows"),
    ).first()
    model = tr.fit_logistic(training_rows(spark, tables_dir))
    return spark.createDataFrame(
        [
            (
                float(model.intercept),
                int(model.numFeatures),
                int(model.numClasses),
                float(model.getThreshold()),
                int(sizes["train_rows"]),
                int(sizes["test_rows"]),
            )
        ],
        "intercept double, num_features int, num_classes int, threshold double, train_rows bigint, test_rows bigint",
    )


def logreg_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the model does on the held-out rows beside its own training rows."""
    rows = labelled_rows(spark, tables_dir).withColumn("part", tr.split_part(F.col("line_no")))
    model = tr.fit_logistic(training_rows(spark, tables_dir))
    return tr.evaluate(rows, model.coefficients.toArray().tolist())


def logreg_tuning(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean log loss of five-fold cross-validation for each strength of regularization, and
    which strength is chosen.

    Only training rows are used.  The model fitted to all of them with the chosen strength is
    saved as ``model`` in ``store_dir``, which must hold none yet, and lines that cannot be
    used are set aside in ``rejects`` there.  Without training rows there is no result and no
    model.
    """
    root = store_dir or shared_work_dir(spark, "logreg_tuning")
    labelled_rows_rejects(spark, tables_dir, os.path.join(root, "rejects"))
    rows = tr.labelled_rows(_lines(spark, tables_dir), keep=("line",)).where(tr.split_part(F.col("line_no")) == "train")
    train = rows.select("label", "features", tr.fold(F.col("line")).alias("fold")).persist()
    try:
        if train.isEmpty():
            return spark.createDataFrame([], TUNING)
        losses = tr.cross_validated_losses(train, tr.STRENGTHS)
        best = min(losses, key=losses.get)
        tr.fit_logistic(train, strength=best).save(os.path.join(root, "model"))
    finally:
        train.unpersist()
    return spark.createDataFrame([(s, loss, s == best) for s, loss in losses.items()], TUNING)

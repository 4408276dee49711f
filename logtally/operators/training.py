"""The labelled training file: parsing, rejects, a repeatable split and a
logistic regression fit without intercept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import java_split_char, md5_percent

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
BAD_LABEL = "bad_label"
BAD_WIDTH = "bad_width"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

TRAIN_PERCENT = 70
SPLIT_SEED = "42"

FOLDS = 5
STRENGTHS = [0.0001, 0.001, 0.01, 0.1, 1.0]
FITS_AT_ONCE = 4


def line_checks(lines: DataFrame) -> DataFrame:
    """Fields of each line and the first rule it breaks, width aside.

    Adds ``fields`` (tab split, trailing empties dropped), ``width`` (feature
    count) and ``reason`` (null when the line passes every rule but width).
    """
    fields = java_split_char(F.col("line"), "\t")
    with_fields = lines.select("line_no", "line", fields.alias("fields"))
    label = F.get(F.col("fields"), 0).try_cast("double")
    reason = (
        F.when(F.size("fields") < 2, F.lit(TOO_FEW_FIELDS))
        .when(~F.forall("fields", lambda f: f.rlike(rf"^{NUMBER}\z")), F.lit(BAD_NUMBER))
        .when(~label.isin(0.0, 1.0), F.lit(BAD_LABEL))
    )
    return with_fields.select(
        "line_no",
        "line",
        "fields",
        (F.size("fields") - 1).alias("width"),
        reason.alias("reason"),
    )


def common_width(checked: DataFrame) -> int | None:
    """The most common feature count among lines passing the other rules
    (ties go to the smaller count).  A one-row aggregate."""
    row = (
        checked.where(F.col("reason").isNull())
        .groupBy("width")
        .count()
        .orderBy(F.col("count").desc(), F.col("width").asc())
        .first()
    )
    return None if row is None else int(row["width"])


def _with_width_rule(checked: DataFrame, width: int | None) -> DataFrame:
    bad_width = F.lit(True) if width is None else (F.col("width") != F.lit(width))
    return checked.withColumn(
        "reason", F.when(F.col("reason").isNull() & bad_width, F.lit(BAD_WIDTH)).otherwise(F.col("reason"))
    )


def labelled_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as ``line_no, label, features``, and ``line`` where ``keep`` names it."""
    checked = line_checks(lines)
    width = common_width(checked)
    valid = _with_width_rule(checked, width).where(F.col("reason").isNull())
    return valid.select(
        "line_no",
        F.get(F.col("fields"), 0).cast("double").alias("label"),
        F.slice("fields", 2, F.size("fields")).cast("array<double>").alias("features"),
        *keep,
    )


def labelled_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, with the first rule they break."""
    checked = line_checks(lines)
    width = common_width(checked)
    return _with_width_rule(checked, width).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def split_part(line_no: Column) -> Column:
    """``train`` when MD5('42:' || line_no) falls in the first 70 of 100 buckets."""
    bucket = md5_percent(F.concat(F.lit(SPLIT_SEED + ":"), line_no.cast("string")))
    return F.when(bucket < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(rows: DataFrame) -> DataFrame:
    return rows.select("line_no", split_part(F.col("line_no")).alias("part"))


def _logistic(strength: float = 0.0, max_iter: int = 1000, tol: float = 1e-12):
    """Binary logistic regression with no intercept: the mean log loss, plus half of
    ``strength`` times the sum of squared weights."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(
        family="binomial",
        fitIntercept=False,
        regParam=strength,
        elasticNetParam=0.0,
        standardization=not strength,  # else weights would be penalized by their feature's spread
        maxIter=max_iter,
        tol=tol,
    )


def _vectors(train: DataFrame, *others: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return train.select("label", array_to_vector("features").alias("features"), *others)


def fit_logistic(train: DataFrame, max_iter: int = 1000, tol: float = 1e-12, strength: float = 0.0):
    """Binary logistic regression with no intercept, by default without regularization.

    Minimizes the mean log-loss over ``train`` (``label``, ``features``) by
    L-BFGS on the executors; iterations stop at ``tol`` or ``max_iter``.
    """
    # L-BFGS passes over the data once per iteration: keep the vectors cached.
    data = _vectors(train).persist()
    model = _logistic(strength, max_iter, tol).fit(data)
    data.unpersist()
    return model


def fold(line: Column, folds: int = FOLDS) -> Column:
    """A line's fold for cross-validation; repeated lines share one."""
    return md5_percent(line, folds).cast("int")


def cross_validated_losses(train: DataFrame, strengths: list[float], folds: int = FOLDS) -> dict[float, float]:
    """Mean log loss over all rows of ``train`` (``label, features, fold``) for each strength of
    regularization, every row judged by a model fitted without its fold.

    The fits run side by side over the same cached rows; one more pass scores all of them.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target

    data = _vectors(train, "fold").persist()
    try:

        def weights(case: tuple[float, int]) -> list[float]:
            strength, left_out = case
            return _logistic(strength, tol=1e-10).fit(data.where(F.col("fold") != left_out)).coefficients.toArray().tolist()

        cases = [(s, k) for s in strengths for k in range(folds)]
        with ThreadPool(FITS_AT_ONCE) as pool:
            fitted = dict(zip(cases, pool.map(inheritable_thread_target(train.sparkSession)(weights), cases), strict=True))
    finally:
        data.unpersist()
    losses = []
    for s in strengths:
        by_fold = F.array(*[F.array(*[F.lit(w) for w in fitted[s, k]]) for k in range(folds)])
        losses.append(F.avg(log_loss(F.col("label"), margin(F.col("features"), F.get(by_fold, F.col("fold"))))).alias(str(s)))
    return dict(zip(strengths, train.agg(*losses).first(), strict=True))


def margin(features: Column, weights: Column) -> Column:
    """The weighted sum of a row's features."""
    return F.aggregate(F.zip_with(features, weights, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def log_loss(label: Column, margin: Column) -> Column:
    """A row's loss, ``log(1 + exp(-s * margin))`` with ``s`` 1 or -1, without overflow."""
    against = F.when(label == 1.0, -margin).otherwise(margin)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def weights_frame(spark, model) -> DataFrame:
    """One row per feature position (1-based) with its weight."""
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [(i + 1, float(w)) for i, w in enumerate(coef)], "feature_index int, weight double"
    )


def mean_gradient(train: DataFrame, weights: list[float]) -> DataFrame:
    """Mean gradient of the log-loss at ``weights`` over ``train``, one column
    per feature; an executor-side aggregate used to check a fit."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    margin = F.aggregate(
        F.zip_with("features", w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    s = F.when(F.col("label") == 1.0, F.lit(1.0)).otherwise(F.lit(-1.0))
    coef = -s / (F.lit(1.0) + F.exp(s * margin))
    grads = [F.avg(coef * F.get(F.col("features"), i)).alias(f"g{i + 1}") for i in range(len(weights))]
    return train.agg(*grads)


def accuracy(rows: DataFrame, weights: list[float], threshold: float = 0.5) -> float:
    """Share of ``rows`` whose label the weights predict (probability above
    ``threshold`` means 1), computed on the executors."""
    import math

    w = F.array(*[F.lit(float(x)) for x in weights])
    margin = F.aggregate(F.zip_with("features", w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    cut = math.log(threshold / (1.0 - threshold))
    hit = ((margin > F.lit(cut)).cast("double") == F.col("label")).cast("double")
    value = rows.agg(F.avg(hit)).first()[0]
    return float(value) if value is not None else float("nan")


def evaluate(rows: DataFrame, weights: list[float]) -> DataFrame:
    """Per ``part`` of ``rows`` (``part``, ``label``, ``features``): the number of rows,
    accuracy, area under the ROC curve and mean log loss of a model without intercept.

    The area is exact, equal margins counting half, and null where a part lacks a label.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    w = F.array(*[F.lit(float(x)) for x in weights])
    scored = rows.select("part", "label", margin(F.col("features"), w).alias("margin")).persist()
    loss = log_loss(F.col("label"), F.col("margin"))
    hit = (F.col("margin") > 0).cast("double") == F.col("label")
    measures = scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(hit.cast("double")).alias("accuracy"),
        F.avg(loss).alias("log_loss"),
    )
    curve = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0)
    area = F.lit(None).cast("double")
    for part in ("train", "test"):
        chosen = scored.where(F.col("part") == part)
        if len(chosen.select("label").distinct().take(2)) == 2:
            area = F.when(F.col("part") == part, F.lit(curve.evaluate(chosen))).otherwise(area)
    found = measures.select("part", "rows", "accuracy", area.alias("auc"), "log_loss").collect()
    scored.unpersist()
    return rows.sparkSession.createDataFrame(found, "part string, rows bigint, accuracy double, auc double, log_loss double")

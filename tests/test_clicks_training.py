import hashlib
import os
import random

import numpy as np
from fixture_data import lines_frame
from pyspark.sql import functions as F

from logtally.operators import clicks as ck
from logtally.operators import training as tr
from logtally.plans import training


def test_click_parse_encode_round_trip(spark, make_records):
    values = [
        "2018-10-16\t1539691200000\tnull\t7\tML\tView",
        "2026-03-02\t1772410208470\t1125\t1060\tDirect\tRegister\n",
        "2026-03-02\t17724\t1\t2\tx",
        "2026-02-30\t1\t1\t2\tx\ty",
        "2026-03-02\tabc\t1\t2\tx\ty",
        "2026-03-02\t1\tnope\t2\tx\ty",
        "2026-03-02\t9000000000000000000\t1\t2\tx\ty",
    ]
    parsed = ck.parse_clicks(make_records(values))
    rows = {r["offset"]: r for r in parsed.collect()}
    assert set(rows) == {0, 1}
    assert rows[0]["user_id"] is None and rows[0]["page_id"] == 7
    encoded = {r["offset"]: r["value"] for r in ck.encode_clicks(parsed).collect()}
    assert encoded[0] == values[0]
    assert encoded[1] == values[1].rstrip("\n")


def test_date_check(spark, make_records):
    values = ["2026-03-01\t1772410208470\t1\t2\tx\ty", "2026-03-02\t1772410208470\t1\t2\tx\ty"]
    rows = ck.date_check(ck.parse_clicks(make_records(values))).collect()
    assert [(r["offset"], r["days_behind"]) for r in rows] == [(0, 1)]


LABELLED = [
    "1\t2.0\t-0.5",
    "0\t1e-1\t3\t",
    "1\tx\t2",
    "1\t\t2",
    "",
    "2\t1\t1",
    "1.0\t1\t1",
    "0\t1\t1\t1",
    "1",
]


def test_labelled_rows_and_rejects(spark):
    lines = lines_frame(spark, LABELLED)
    rows = {r["line_no"]: (r["label"], r["features"]) for r in tr.labelled_rows(lines).collect()}
    assert rows == {1: (1.0, [2.0, -0.5]), 2: (0.0, [0.1, 3.0]), 7: (1.0, [1.0, 1.0])}
    rejects = {r["line_no"]: r["reason"] for r in tr.labelled_rejects(lines).collect()}
    assert rejects == {3: "bad_number", 4: "bad_number", 5: "too_few_fields", 6: "bad_label", 8: "bad_width", 9: "too_few_fields"}


def test_split_is_md5_bucket(spark):
    import hashlib

    lines = lines_frame(spark, ["1\t1"] * 200)
    got = {r["line_no"]: r["part"] for r in tr.train_test_split(tr.labelled_rows(lines)).collect()}
    for n, part in got.items():
        h = int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16)
        assert part == ("train" if h % 100 < 70 else "test")


def test_logreg_gradient_near_zero(spark, sf001):
    from logtally.plans.training import logreg_training, training_rows

    weights = [r["weight"] for r in logreg_training(spark, sf001).orderBy("feature_index").collect()]
    grads = tr.mean_gradient(training_rows(spark, sf001), weights).first()
    assert max(abs(g) for g in grads) < 1e-4


def test_logreg_summary_and_held_out_accuracy(spark, sf001):
    from pyspark.sql import functions as F

    from logtally.plans.training import labelled_rows, logreg_summary, logreg_training

    summary = logreg_summary(spark, sf001).first()
    rows = labelled_rows(spark, sf001)
    parts = rows.select(tr.split_part(F.col("line_no")).alias("part")).groupBy("part").count().collect()
    sizes = {r["part"]: r["count"] for r in parts}
    assert summary["intercept"] == 0.0 and summary["num_classes"] == 2 and summary["threshold"] == 0.5
    assert summary["num_features"] == len(rows.first()["features"])
    assert (summary["train_rows"], summary["test_rows"]) == (sizes["train"], sizes["test"])
    weights = [r["weight"] for r in logreg_training(spark, sf001).orderBy("feature_index").collect()]
    held_out = rows.where(tr.split_part(F.col("line_no")) == "test")
    assert tr.accuracy(held_out, weights) > 0.85


def test_very_wide_lines_parse(spark):
    row = tr.labelled_rows(lines_frame(spark, ["1" + "\t0.5" * 20_000])).first()
    assert row["label"] == 1 and len(row["features"]) == 20_000


def test_tuning_minimizes_the_stated_loss_and_saves_the_model(spark, workdir):
    from pyspark.ml.classification import LogisticRegressionModel

    draw = random.Random(8)
    lines = []
    for _ in range(300):
        x = [round(draw.gauss(0, s), 3) for s in (1, 5)]
        lines.append("\t".join(map(str, [int(x[0] - 0.1 * x[1] + draw.gauss(0, 1) > 0), *x])))
    lines_frame(spark, [*lines, lines[0], "no numbers"]).write.parquet(os.path.join(workdir, "labelled_lines.parquet"))
    store = os.path.join(workdir, "store")
    found = {r["strength"]: r for r in training.logreg_tuning(spark, workdir, store).collect()}

    used = [lines_no for lines_no in training.training_rows(spark, workdir).select("line_no").toPandas()["line_no"]]
    rows = [([*lines, lines[0]][n - 1]) for n in used]
    values = np.array([[float(v) for v in r.split("\t")] for r in rows])
    signs, x = values[:, 0] * 2 - 1, values[:, 1:]
    folds = np.array([int(hashlib.md5(r.encode()).hexdigest()[:8], 16) % 5 for r in rows])

    def fit(chosen, strength):
        w = np.zeros(2)
        for _ in range(50):  # Newton's method
            p = 1 / (1 + np.exp(signs[chosen] * (x[chosen] @ w)))
            gradient = -(signs[chosen] * p) @ x[chosen] / chosen.sum() + strength * w
            curve = (x[chosen].T * (p * (1 - p))) @ x[chosen] / chosen.sum() + strength * np.eye(2)
            w = w - np.linalg.solve(curve, gradient)
        return w

    for strength, row in found.items():
        w = np.array([fit(folds != k, strength) for k in range(5)])
        loss = np.log1p(np.exp(-signs * (x * w[folds]).sum(axis=1))).mean()
        assert abs(row["log_loss"] - loss) < 1e-6
    best = min(found.values(), key=lambda r: r["log_loss"])
    assert [r["strength"] for r in found.values() if r["chosen"]] == [best["strength"]]
    saved = LogisticRegressionModel.load(os.path.join(store, "model")).coefficients.toArray()
    assert np.allclose(saved, fit(folds >= 0, best["strength"]), atol=1e-5)

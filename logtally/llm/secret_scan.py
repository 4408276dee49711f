"""Secrets in texts: known forms, and strings that look random to a character model.

Two Markov models of neighbouring characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A string is reported when the first
explains it much better than the second.  Everything is SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import text_or_empty
from logtally.llm.spans import tagged, with_matches, written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Forms that count as secrets without a score.
BASE_PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}

LEAST_VALUE = 12
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
# Log-likelihood ratio, in nats, from which a candidate is reported.
LEAST_RATIO = 16.0
CODES = 128
OWN_WEIGHT = 8


def _codes(text: Column) -> Column:
    """A string's characters as numbers below ``CODES``; all others share 0."""
    return F.transform(F.split(text, ""), lambda c: F.when(F.ascii(c) < CODES, F.ascii(c)).otherwise(0))


def fit(samples: DataFrame, token_col: str = "token", random_col: str = "is_random") -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random against
    ordinary, from labelled strings.

    Transition counts are summed on the executors; at most two tables of 128 by 128
    counts reach the caller.  Null strings and null
    labels are left out; with no samples every ratio is 0.
    """
    codes = samples.where(F.col(token_col).isNotNull() & F.col(random_col).isNotNull()).select(
        F.col(random_col).alias("r"), _codes(F.col(token_col)).alias("codes")
    )
    pairs = codes.select("r", F.explode(F.expr(f"transform(slice(codes, 2, size(codes)), (c, i) -> codes[i] * {CODES} + c)")).alias("pair"))
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    for row in pairs.groupBy("r", "pair").count().collect():
        counts[bool(row["r"])][row["pair"]] += row["count"]
    likely = {label: _transitions(found) for label, found in counts.items()}
    return [math.log(a) - math.log(b) for a, b in zip(likely[True], likely[False], strict=True)]


def _transitions(counts: list[int]) -> list[float]:
    """The probability of each character after each other one.  Where a pair is rare, the
    second character's own frequency counts."""
    total = sum(counts)
    alone = [(sum(counts[code::CODES]) + 0.5) / (total + 0.5 * CODES) for code in range(CODES)]
    likely = []
    for first in range(CODES):
        row = counts[first * CODES : (first + 1) * CODES]
        likely += [(n + OWN_WEIGHT * p) / (sum(row) + OWN_WEIGHT) for n, p in zip(row, alone, strict=True)]
    return likely


def randomness(text: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string under the fitted models."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        gain = F.when(state["last"] < 0, 0.0).otherwise(F.get(table, state["last"] * CODES + code))
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(_codes(text), start, step, lambda state: state["sum"])


def _base(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    df = docs.select(F.col(id_col).alias("__id"), text_or_empty(text_col).alias("__text"))
    for kind, pattern in BASE_PATTERNS.items():
        df = with_matches(df, kind, "__text", pattern, F.col("__text").contains("AKIA") if kind == "access" else None)
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 2)
    return df.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= LEAST_VALUE))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 20_000) -> DataFrame:
    """Training strings from at most ``max_docs`` texts, those with the smallest hashed ids:
    values in the known forms of secrets as random, words of eight letters and more as ordinary."""
    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_docs)
    found = _base(docs.join(F.broadcast(chosen.distinct()), id_col), id_col, text_col)
    secrets = F.concat(
        F.transform("assign", lambda s: F.regexp_extract(s["match"], ASSIGN, 2)),
        F.transform("access", lambda s: s["match"]),
        F.transform("hex", lambda s: s["match"]),
    )
    words = F.regexp_extract_all("__text", F.lit(r"(?<![A-Za-z0-9_-])[A-Za-z][A-Za-z_-]{7,}+(?![0-9=+/])"), F.lit(0))
    return found.select(F.explode(secrets).alias("token"), F.lit(True).alias("is_random")).unionByName(
        found.select(F.explode(words).alias("token"), F.lit(False).alias("is_random"))
    )


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of secrets in every text: the id and the arrays ``assign``, ``access``,
    ``hex`` and ``random``, whose spans have ``start``, ``end``, ``match`` and ``before``.

    ``random`` holds strings of 16 characters and more whose ratio under the fitted
    models is at least ``LEAST_RATIO`` and that overlap none of the other kinds.  One row
    per input row; null or empty texts have empty arrays.  Other columns of ``docs``
    are ignored, whatever their names.
    """
    df = with_matches(_base(docs, id_col, text_col), "random", "__text", CANDIDATE)
    known = F.concat(*BASE_PATTERNS)
    apart = lambda a: ~F.exists(known, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    df = df.withColumn("random", F.filter("random", lambda s: apart(s) & (randomness(s["match"], ratios) >= LEAST_RATIO)))
    return df.drop("__text").withColumnRenamed("__id", id_col)


def secrets_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the known forms, a digest of their places, and all places as text."""
    base = [tagged(kind, kind, i) for i, kind in enumerate(BASE_PATTERNS)]
    return found.select(
        id_col,
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(written(F.concat(*base)), 256).alias("base_sha256"),
        written(F.concat(*base, tagged("random", "random", len(base)))).alias("spans"),
    )

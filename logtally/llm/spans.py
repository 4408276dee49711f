"""Places of pattern matches in texts, found with SQL functions alone.

SQL gives the matches of a pattern and the text between them, but not where they are.
The places follow from the running sum of both lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64


def _running_sums(sizes: str) -> str:
    """Running sums of an array: sums of blocks first, then inside each block, so
    that appending to arrays stays cheap for very many matches."""
    block = f"slice({sizes}, b * {BLOCK} + 1, {BLOCK})"
    blocks = f"sequence(0, cast(ceil(size({sizes}) / {BLOCK}) as int) - 1)"
    before = (
        f"aggregate(transform({blocks}, b -> aggregate({block}, 0, (s, x) -> s + x)), "
        "array(0), (a, x) -> array_append(a, element_at(a, -1) + x))"
    )
    inside = f"slice(aggregate({block}, array(o), (a, x) -> array_append(a, element_at(a, -1) + x)), 2, {BLOCK})"
    return f"flatten(transform(slice({before}, 1, size({blocks})), (o, b) -> {inside}))"


def with_matches(df: DataFrame, name: str, text: str, pattern: str, only_if: Column | None = None) -> DataFrame:
    """Add ``name``: an array of the leftmost non-overlapping matches of ``pattern`` in
    column ``text``, as structs of ``start`` and ``end`` (code points, end exclusive),
    ``match``, and ``before``, the text since the previous match.

    ``only_if`` is a cheap condition that every text with a match meets.  Patterns may
    not match the empty string.  A null text has no matches.
    """
    found, gaps, sizes, ends = (f"__{name}_{part}" for part in ("found", "gaps", "sizes", "ends"))
    hits = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    if only_if is not None:
        hits = F.when(only_if, hits)
    df = df.withColumn(found, hits)
    df = df.withColumn(gaps, F.when(F.size(found) > 0, F.split(F.col(text), pattern, -1)))
    df = df.withColumn(sizes, F.expr(f"transform(`{found}`, (m, i) -> length(m) + length(`{gaps}`[i]))"))
    df = df.withColumn(ends, F.when(F.size(found) > 0, F.expr(_running_sums(f"`{sizes}`"))))
    spans = F.expr(
        f"transform(`{ends}`, (e, i) -> struct(e - length(`{found}`[i]) as start, e as end, `{found}`[i] as match, `{gaps}`[i] as before))"
    )
    empty = F.expr("cast(array() as array<struct<start: int, end: int, match: string, before: string>>)")
    return df.withColumn(name, F.coalesce(spans, empty)).drop(found, gaps, sizes, ends)


def with_nearby(df: DataFrame, name: str, text: str, chars: int) -> DataFrame:
    """Add to the spans in ``name`` the text around them: ``left`` and ``right``, up to
    ``chars`` characters each, other matches included.

    The text is cut into pieces once, so that many matches in a long text stay cheap.
    """
    pieces = f"__{name}_pieces"
    cut = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))
    df = df.withColumn(pieces, F.when(F.size(name) > 0, cut))

    def part(first: str, last: str) -> str:
        """Characters from ``first`` up to ``last``, which lie in two neighbouring pieces."""
        piece = f"cast(floor(({first}) / {chars}) as int)"
        both = f"concat(get(`{pieces}`, {piece}), coalesce(get(`{pieces}`, {piece} + 1), ''))"
        return f"coalesce(substring({both}, ({first}) % {chars} + 1, ({last}) - ({first})), '')"

    left, right = part(f"greatest(s.start - {chars}, 0)", "s.start"), part("s.end", f"s.end + {chars}")
    fields = "s.start as start, s.end as end, s.match as match, s.before as before"
    return df.withColumn(name, F.expr(f"transform(`{name}`, s -> struct({fields}, {left} as left, {right} as right))")).drop(pieces)


def tagged(spans: str, kind: str, rank: int) -> Column:
    """Spans as structs that sort by start, then by the rank of their kind."""
    return F.transform(
        F.col(spans),
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def written(spans: Column) -> Column:
    """Tagged spans as ``kind:start:end``, in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

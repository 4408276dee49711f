"""Merkle manifests, periodic runs and token counts against plain versions of themselves."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm import merkle, periodic_runs, token_counts

SCHEMA = "doc_id bigint, text string, lang string, id string, node int, tree int"


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, t, lang in rows], SCHEMA)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(level, width):
    """The root of a list of digests."""
    while len(level) > 1:
        level = [sha(*level[i : i + width]) for i in range(0, len(level), width)]
    return level[0]


def manifest(rows, **kw):
    rows = rows.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("text")))
    found = merkle.manifest(rows, "leaf", "lang", "doc_id", carry=("doc_id", "text"), **kw)
    hexed = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")]
    folded = F.lower(F.hex(merkle.root_of(F.col("leaf"), F.col("proof")))).alias("folded")
    forged = merkle.root_of(merkle.leaf(F.col("doc_id"), F.lit("forged")), F.col("proof")) == F.col("root")
    return found.select("doc_id", *hexed, folded, forged.alias("forged"), F.size("proof").alias("levels")).collect()


@pytest.mark.parametrize("width", [2, 3])
def test_manifest_matches_plain_trees(spark, width):
    rows = [(i, f"t{i}", lang) for lang, n in (("en", 11), ("de", 1), (None, 4), ("é", 2), ("", 3)) for i in range(n)]
    rows += [(None, "a", "en"), (3, "t3", "en"), (3, None, "en")]  # no id, a repeated row, a repeated id
    found = manifest(docs(spark, rows), width=width)
    assert len(found) == len(rows)
    subroots = []
    for lang in (None, "", "de", "en", "é"):
        own = sorted((i is not None, i or 0, plain_leaf(i, t)) for i, t, x in rows if x == lang)
        subroots.append(plain_tree([leaf for *_, leaf in own], width))
    assert {r.subroot for r in found} == set(subroots)
    assert {r.root for r in found} | {r.folded for r in found} == {plain_tree(subroots, width)}
    assert sorted(r.leaf for r in found) == sorted(plain_leaf(i, t) for i, t, _ in rows)
    assert not any(r.forged for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    (only,) = manifest(docs(spark, [(1, None, None)]))
    assert only.leaf == only.subroot == only.root == only.folded == plain_leaf(1, None)
    assert only.levels == 0
    assert manifest(docs(spark, [])) == []


def plain_runs(words, min_words, min_repeats):
    found = set()
    for p in range(len(words) // min_repeats, 0, -1):
        start = 0
        while start + p < len(words):
            stop = start + p
            while stop < len(words) and words[stop] == words[stop - p]:
                stop += 1
            if stop - start >= max(min_words, min_repeats * p):
                found = {run for run in found if run[:2] != (start, stop - start)} | {(start, stop - start, p)}
            start = max(start + 1, stop - p)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force(spark):
    draw = random.Random(11)
    texts = [None, "", " \n", "a", "a " * 24, "a " * 23, "b " + "a b c " * 9, "é é " * 30]
    for _ in range(300):
        letters = "abcdefgh"[: draw.choice([2, 3, 8])]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            at, unit = draw.randint(0, len(words)), [draw.choice(letters) for _ in range(draw.randint(1, 14))]
            words[at:at] = (unit * 9)[: draw.randint(1, 9 * len(unit))]
        texts.append(draw.choice(" \t\n").join(words))
    for min_words, min_repeats in ((24, 3), (9, 3), (20, 5)):
        found = periodic_runs.find_runs(docs(spark, [(i, t, "") for i, t in enumerate(texts)]), min_words=min_words, min_repeats=min_repeats)
        found = {r.doc_id: r for r in found.collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            runs = plain_runs(words, min_words, min_repeats)
            assert [tuple(r) for r in found[i].runs] == runs
            repeats = {k for start, length, p in runs for k in range(start + p, start + length)}
            assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)


def test_lyndon_groups():
    draw = random.Random(12)
    for _ in range(200):
        text = [draw.randrange(3) for _ in range(draw.randint(1, 20))]
        names = sorted(set(text))
        text = [names.index(x) for x in text]
        length, group = periodic_runs.lyndon_groups(text)
        roots = []
        for i in range(len(text)):
            starts = [text[i : i + n] for n in range(1, len(text) - i + 1)]
            roots.append(tuple(max((w for w in starts if all(w < w[k:] for k in range(1, len(w)))), key=len)))
        assert length.tolist() == [len(r) for r in roots]
        assert all((roots[i] == roots[j]) == (group[i] == group[j]) for i in range(len(text)) for j in range(i))


def test_long_runs_take_little_time(spark):
    long = ["a " * 200_000, " ".join(str(i % 7000) for i in range(200_000))]
    found = periodic_runs.find_runs(docs(spark, [(i, t, "") for i, t in enumerate(long)])).collect()
    assert sorted(tuple(r.runs[0]) for r in found) == [(0, 200_000, 1), (0, 200_000, 7000)]


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(13)
    texts = [None, "", " ", "<|endoftext|>a<|startoftext|><|endoftext|>", "<|endoftext", "a" * 40_000, "Antidisestablishmentarianism"]
    texts += ["".join(draw.choice("aabeinst'sSßΣσİI ́é\x85\x1c२३𝒳👍🏽\u0000\n漢字!?") for _ in range(draw.randint(0, 80))) for _ in range(500)]
    texts.append(texts[-1])
    found = {r.doc_id: r for r in token_counts.count_tokens(docs(spark, [(i, t, "") for i, t in enumerate(texts)]), path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(docs(spark, []), path).count() == 0


def test_merges_are_taken_by_rank_and_from_the_left():
    ranks = {("a", "a"): 1, ("b", "a"): 0, ("aa", "aa"): 2}
    assert token_counts.tokens_left(list("aaaaa"), ranks) == 2  # aaaa a
    assert token_counts.tokens_left(list("aba"), ranks) == 2  # a ba
    assert token_counts.tokens_left([], ranks) == 0

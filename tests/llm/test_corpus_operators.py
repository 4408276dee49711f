"""Corpus operators on small made-up rows, held against plain versions of themselves."""

import hashlib
import os
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import (
    bpe,
    components,
    decontaminate,
    exact_dedup,
    html_text,
    near_dedup,
    pii,
    secret_scan,
    substring_dedup,
    toxicity,
    url_filter,
)
from logtally.llm.common import join_groups, rows_with_ids, rows_without_ids
from logtally.llm.queries import HOST_RULES, rank_file
from logtally.llm.spans import with_matches

WORDS = [a + b + c for a, b, c in product("kmrt", "aeiou", ["", "n", "lo", "sti"])]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, score int")


@pytest.mark.parametrize(
    "run",
    [
        exact_dedup.exact_duplicates,
        near_dedup.near_duplicates,
        substring_dedup.remove_repeats,
        pii.find_personal_data,
        lambda docs: secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_strings(docs))),
        lambda docs: bpe.encode(docs, rank_file()),
    ],
)
def test_empty_tables_and_texts(spark, run):
    assert run(table(spark, [])).count() == 0
    assert run(table(spark, [None, "", " ", "a", None])).count() == 5


def test_exact_duplicates(spark):
    texts = ["a b", "ab", " a b ", None, "", "\t\n", "abc", prose(1, 9000), prose(1, 9000) + " "]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    assert [(found[i].keep_id, found[i].group_size) for i in range(9)] == [(2, 3)] * 3 + [(5, 3)] * 3 + [(6, 1)] + [(8, 2)] * 2
    assert [i for i in found if found[i].kept] == [i for i in found if i in (2, 5, 6, 8)]


def test_fingerprints_combine_and_collisions_are_found(spark):
    hasher, data = exact_dedup.Fingerprinter(exact_dedup.BASES[0]), prose(2, 9000).encode()
    assert hasher.join(hasher.of(data[:777]), hasher.of(data[777:])) == hasher.of(data)
    # in base 1 a fingerprint is the sum of the bytes, the same for both texts
    docs = table(spark, ["ab", "ba"])
    assert {r.group_size for r in exact_dedup.exact_duplicates(docs, bases=(1, exact_dedup.BASES[0])).collect()} == {1}
    with pytest.raises(RuntimeError):
        exact_dedup.exact_duplicates(docs, bases=(1,))


def test_removed_repeats_match_brute_force(spark):
    passage, length = prose(3, 120), 100
    texts = [prose(4, 80) + passage, passage[50:400] + prose(5, 90), "of " * 300, None, "short", passage[:99], prose(6, 400), "é" * 30 + passage[7:130]]
    texts += [prose(4, 80)[:200] + "!" + prose(4, 80)[200:]] * 2
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for x in data:
        for p in range(len(x) - length + 1):
            seen[x[p : p + length]] = seen.get(x[p : p + length], 0) + 1
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, texts), length=length).collect()}
    for i, x in enumerate(data):
        gone = {q for p in range(len(x) - length + 1) if seen[x[p : p + length]] > 1 for q in range(p, p + length)}
        assert bytes(found[i].kept) == bytes(b for q, b in enumerate(x) if q not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(x), len(gone))
        assert found[i].n_spans == sum(q - 1 not in gone for q in gone)


def test_near_duplicates_keep_chains_together(spark):
    base = prose(7, 300).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (20, 90, 160)]
    texts = [" ".join(base), *edited, edited[0].upper(), prose(8, 300), prose(9, 3), prose(9, 3), None]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [found[i].class_id for i in range(9)] == [0, 0, 0, 0, 0, 5, 6, 6, 8]
    assert [i for i in range(9) if found[i].kept] == [0, 5, 6, 8]


def test_rows_with_ids(spark):
    rows = spark.range(3000).withColumn("text", F.col("id").cast("string"))
    for wanted in ([], [5], range(0, 6000, 7)):
        ids = spark.createDataFrame([(i,) for i in wanted], "id long")
        assert sorted(r.id for r in rows_with_ids(rows, ids).collect()) == [i for i in wanted if i < 3000]
        left = rows_without_ids(rows, ids, "id")
        assert sorted(r.id for r in left.collect()) == sorted(set(range(3000)) - set(wanted))
        assert left.columns == rows.columns


def test_rows_of_frequent_keys_join_like_others(spark):
    keys = [0] * 2000 + [None] * 3 + [i for i in range(1, 1500) for _ in range(1 + i % 2)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    groups = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    joined = join_groups(rows, groups.where("n > 1"), "key", "n", len(keys)).collect()
    assert sorted((r.id, r.key) for r in joined) == [(i, k) for i, k in enumerate(keys) if k is not None and (k == 0 or k % 2)]
    assert all(r.first == keys.index(r.key) for r in joined)


def test_samples_are_picked_before_texts_are_shuffled(spark, capsys):
    docs = table(spark, [prose(i, 9) for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None), (1, 0)], "doc_id bigint, toxic int")
    assert toxicity.fit(docs, labels).terms.size and toxicity.fit(docs, labels.limit(0)).score(np.zeros(1, np.int32)) == 0.5
    secret_scan.labelled_strings(docs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_samples_agree_as_often_as_weights_overlap():
    draw = np.random.default_rng(1)
    shingles, weights = np.unique(draw.integers(0, 1 << 63, 900, np.uint64)), draw.random(900).astype(np.float32) + 0.1
    sampler = near_dedup.WeightedSampler(1500)
    a, b = slice(0, 700), slice(200, 900)
    agree = (sampler.sample(shingles[a], weights[a]) == sampler.sample(shingles[b], weights[b])).mean()
    assert abs(agree - weights[200:700].sum() / weights.sum()) < 0.06


def test_connected_components(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(pairs, "u bigint, v bigint")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def test_leaks_with_edits(spark):
    item = prose(10, 40)
    edited = item[:50] + "zz" + item[53:90].upper() + item[92:]
    items = spark.createDataFrame([(1, item), (2, prose(11, 40)), (3, None), (4, ""), (5, "a b c")], "item_id bigint, text string")
    texts = [prose(12, 200) + " " + item + " " + prose(13, 50), edited, item[:100], prose(14, 500), None, "", "a b c"]
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(table(spark, texts), items).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1)}
    assert item[found[2, 1].item_start : found[2, 1].item_end] == texts[2][found[2, 1].start : found[2, 1].end]
    exact = found[(0, 1)]
    assert exact.edits == 0 and texts[0][exact.start : exact.end] == item
    assert decontaminate.find_leaks(table(spark, texts), items.limit(0)).count() == 0


def edit_distance(a, b, anywhere=False):
    """Edits between two texts, or between the first and the nearest stretch of the second."""
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1))
    return min(row) if anywhere else row[-1]


def test_leaks_match_plain_alignment(spark, monkeypatch):
    draw = random.Random(17)
    items = [prose(60 + i, 40)[:size] for i, size in enumerate((40, 100, 150, 300))]
    texts = []
    for _ in range(60):  # half, most or all of an item, with some characters lost, added or changed
        item = draw.choice(items)
        copied = list(item[: draw.choice([len(item) // 2, len(item) * 2 // 3, len(item)])])
        for _ in range(draw.choice([0, 3, len(copied) // 12, len(copied) // 6])):
            at = draw.randrange(len(copied))
            copied[at : at + draw.randint(0, 1)] = draw.choice(["", "#"])
        texts.append(prose(draw.randint(100, 200), 10) + " " + "".join(copied) + " " + prose(draw.randint(100, 200), 10))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 200)  # several blocks
    rows = decontaminate.find_leaks(table(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id, r.item_start, r.item_end): r for r in rows}
    assert len(found) == len(rows)
    expected = {}
    for i, text in enumerate(texts):
        for item, whole in enumerate(items):
            edits = {key[1:]: edit_distance(part, text, anywhere=True) for key, part in decontaminate.passages(item, whole)}
            near = {k: n for k, n in edits.items() if n <= (k[1] - k[0]) // 10}
            kept = [k for k in near if k[2]] or list(near)
            expected |= {(i, item, *k[:2]): near[k] for k in kept}
    assert {k: r.edits for k, r in found.items()} == expected
    for (i, item, first, last), r in found.items():
        assert edit_distance(items[item][first:last], texts[i][r.start : r.end]) == r.edits
    assert len({k[0] for k in found}) > 30 and any(k[3] - k[2] == decontaminate.PASSAGE for k in found)


@pytest.mark.parametrize("size, most_edits", [(10, 0.1), (15, 0.1), (20, 0.1), (23, 0.1), (31, 0.1), (81, 0.1), (60, 0.25)])
def test_short_texts_keep_their_edits(size, most_edits):
    item = prose(16, 40)[:size]
    budget = int(size * most_edits)
    for edits in (budget, budget + 1):
        changed = list(item)
        for i in range(edits):
            changed[(2 * i + 1) * size // (2 * edits)] = "#"
        text = "=" * 30 + "".join(changed) + "=" * 30
        found = [leak[:2] for part in decontaminate.benchmarks([(1, item)], most_edits) for leak in part.search(text)]
        assert found == ([(1, edits)] if edits == budget else [])


def test_places_of_matches(spark):
    texts = ["x12é345", "", None, "7", "1 " * 500]
    found = {r.doc_id: r.m for r in with_matches(table(spark, texts), "m", "text", "[0-9]+").collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end) for s in found[i]] == [m.span() for m in re.finditer("[0-9]+", text or "")]


def test_personal_data(spark):
    # invented addresses and numbers
    texts = [
        "é a.b@c.org_d@e.fr, 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999",
        "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; phone 030/1234567, order 030/7654321",
        "a" * 100_000 + " " + "1." * 50_000,
        None,
    ]
    found = {r.doc_id: r for r in pii.personal_data_report(pii.find_personal_data(table(spark, texts))).collect()}
    first = found[0]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 2, 1, 1)
    assert first.spans.startswith("email:2:11,email:11:18,ip:20:27,ip:28:35,card:47:66,phone:67:")
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert [s.split(":")[0] for s in found[1].spans.split(",")] == ["iban", "local_phone"]
    assert found[3].spans == "" and found[2].n_ip > 0


def test_account_numbers_end_where_their_country_says(spark):
    # invented account numbers with valid check digits
    def iban(country, rest):
        digits = "".join(str(int(c, 36)) for c in rest + country + "00")
        code = f"{country}{98 - int(digits) % 97:02d}{rest}"
        return " ".join(code[i : i + 4] for i in range(0, len(code), 4))

    codes = [iban("AT", "1904300234573201"), iban("BE", "539007547034"), iban("ES", "21000418450200051332"), iban("NO", "86011117947")]
    texts = [f"{code} {after}" for code in codes for after in ("BIC: ABCDEFGH", "12", codes[0], "")]
    found = {r.doc_id: r.iban for r in pii.find_personal_data(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [s.match for s in found[i]] == [codes[i // 4]] + [codes[0]] * (i % 4 == 2), text


def test_context_reaches_past_other_numbers_and_to_both_sides(spark):
    # invented numbers
    texts = [
        "SSN: 123-45-6789, 987-65-4321",
        "Tel. 030/1234567, 030/7654321 or 040/7654321",
        "é" * 77 + " 030/1234567 (mobile)",
        "order 030/7654321, phone 030/1234567",
        "030/1234567" + " " * 40 + "phone",
        "123-45-6789",
    ]
    rows = {r.doc_id: r for r in pii.find_personal_data(table(spark, texts)).collect()}
    assert [len(rows[i].national_id) + len(rows[i].local_phone) for i in range(6)] == [2, 3, 1, 1, 0, 0]
    for i, text in enumerate(texts):
        for s in [*rows[i].national_id, *rows[i].local_phone]:
            assert (s.left, s.right) == (text[max(0, s.start - 40) : s.start], text[s.end : s.end + 40])


def test_secrets(spark):
    # invented keys
    hexes = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(60)]
    keys = ["".join(random.Random(i).choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=32)) for i in range(61)]
    texts = [f'{prose(i, 60)} the_quick_brown_identifier api_key = "{k}" {h}' for i, (k, h) in enumerate(zip(keys, hexes))]
    texts += [f"see {keys[60]} and some_long_ordinary_identifier_name", "SECRET=short token: AKIA" + "B" * 16, None]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in secret_scan.secrets_report(secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_strings(docs)))).collect()}
    assert (found[0].n_assign, found[0].n_hex) == (1, 1)
    assert found[60].spans == "random:4:36"
    assert (found[61].n_assign, found[61].n_access) == (1, 1)
    assert found[62].spans == ""


def test_pieces_encode_like_whole_texts(spark):
    coder = bpe._encoding(bpe._read(rank_file()), bpe.SPLIT_PATTERN)
    texts = [prose(1, 3000) + "\n\n  'll 12,5 ", " \n\t" * 3000, "x" * 5000, "日本語。" * 900, "<|endoftext|> é​  ok", None, ""]
    for text in filter(None, texts):
        assert [i for part in bpe.pieces(text, 40) for i in coder.encode_ordinary(part)] == coder.encode_ordinary(text)
    for row in bpe.decode(bpe.encode(table(spark, texts), rank_file()), rank_file()).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    both = bpe.encode(table(spark, texts), rank_file(), with_decoded=True)
    assert sorted(both.collect()) == sorted(bpe.decode(bpe.encode(table(spark, texts), rank_file()), rank_file()).collect())


def test_minimum_cut_matches_brute_force():
    draw = random.Random(1)
    for _ in range(60):
        gain = [draw.gauss(0, 1) for _ in range(draw.randint(1, 7))]
        links = [(a, b, draw.random()) for a, b in combinations(range(len(gain)), 2) if draw.random() < 0.5]

        def cost(labels):
            return sum(abs(g) for g, x in zip(gain, labels) if (g > 0) != x) + sum(c for a, b, c in links if labels[a] != labels[b])

        assert abs(cost(html_text.minimum_cut(gain, links)) - min(map(cost, product([False, True], repeat=len(gain))))) < 1e-6


def test_page_text(spark):
    page = (
        "<title>t</title><nav><a href=x>Home</a></nav><div class='cookie-notice'><p>We use cookies.</p></div><article><h1>Head</h1>"
        "<p>First &amp; <b>bold</b>\n text.<p>No.<div class=comments><p>Nice one!</p></div></article><footer>(c)</footer>"
    )
    pages = spark.createDataFrame([(i, page) for i in range(5)] + [(5, None), (6, ""), (7, "<div>" * 3000)], "page_id bigint, html string")
    found = dict(html_text.extract_text(pages, html_text.fit(pages)).select("page_id", "text").collect())
    assert found[0] == "Head\n\nFirst & bold text.\n\nNo."
    assert found[5] == found[6] == found[7] == ""


def test_names_of_frames_do_not_hide_the_article():
    text, side = "A long sentence of the article. " * 5, "<nav>Home</nav><div class=sidebar>Links</div>"
    comment = "<div id=comments><article class=comment-body>Nice!</article></div>"

    def content(html):
        return [b.text for b in html_text.page_blocks(html) if not b.side]

    for page in (
        f"<body class=has-sidebar>{side}<article class='post comments-open'><p>{text}</article>{comment}",
        f"<body><div class='wrap has-sidebar'><div id=social>{side}<main class=share><p>{text}</main></div>{comment}</div>",
        f"<div>{text}</div><div class=related><article>Read this too</article></div>{side}",
        f"<article><p>{text}<article class=comment>Nice!</article></article>{side}",
    ):
        assert content(page) == [text.strip()]


@pytest.mark.parametrize(
    "page",
    [
        "<article><div><button>Menu</div><p>Text</p></article>",
        "<body><button>Menu<article><p>Text</article>",
        "<article><div><button><div>Menu</div> more</button></div><p>Text</article>",
        "<article><p>Te<svg><g/><path d=x /><svg><text>a</text></svg><text>b</text></svg>xt</article>",
        "<article><p>Text <span class=ad>Buy <span>this</span> now</span></article>",
        "<article><p><span class='x sponsored'>Buy</p><p>Text</p></article>",
        "<article><p>Text<select><option>a<option>b</select></article>",
    ],
)
def test_untidy_pages_keep_their_text_and_nothing_else(page):
    assert [b.text for b in html_text.page_blocks(page) if not b.side] == ["Text"]


def test_held_out_toxicity(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    ones, zeros = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    assert np.mean([a > b for a in ones for b in zeros]) > 0.95
    assert sum(s >= 0.7 for s in zeros) <= 0.01 * len(zeros)


def test_url_verdicts(spark):
    # invented hosts
    urls = ["http://A.example.com/en/x?y", "https://www.example.com/en/", "http://x.net/es/1", "http://com", "no url", None, "http://bad.org/a", "http://good.org/b#c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    outcomes = spark.createDataFrame([("bad.org", True)] * 60 + [("good.org", False)] * 60 + [("new.org", None)], "host string, bad boolean")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.host_reputation(outcomes), HOST_RULES).collect()}
    assert [found[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None]
    assert [found[i].verdict for i in range(8)] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert (found[0].host, found[0].path, found[5].host, found[7].path) == ("a.example.com", "/en/x", "", "/b")


def test_hosts_of_unwanted_pages_are_blocked(spark):
    # invented hosts and pages
    text, spam = prose(15, 200), "Casino bets, cheap pills, poker! " * 5
    rows = [("http://casino-one.test/a", text)] * 12 + [("http://plain.test/b", spam)] * 12 + [("http://xxx.test/", None)] * 12
    rows += [(f"http://site{i % 20}.test/essex/adulthood", text) for i in range(400)] + [("http://large.test/", text)] * 900 + [("http://large.test/", spam)] * 130
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    verdicts = url_filter.judge_urls(pages, url_filter.host_reputation(url_filter.page_outcomes(pages)))
    assert {r.host for r in verdicts.where("verdict = 'block'").collect()} == {"casino-one.test", "plain.test", "xxx.test"}


def test_pipeline_keeps_one_clean_copy(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = left.collect()
    assert 0.6 * len(texts) < len(rows) < len(texts)
    assert all(r.text == texts[r.doc_id] for r in rows)

"""Token counts by byte-pair merging, without making token ids.

A word starts as its characters, in a linked list; a heap holds the neighbours that may
merge.  The pair of lowest rank merges first, the leftmost of several, until none is left.
What remains is one token each, so the count is the symbols at the start less the merges.
A word of any length takes time in proportion to its length, but for the heap's logarithm.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm.common import row_blocks, text_or_empty

KEPT_WORDS = 1 << 18  # counts that a task keeps, of words of up to KEPT_CHARS
KEPT_CHARS = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    own = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else "" for b in range(256)]
    spare = iter(range(256, 512))
    return [c or chr(next(spare)) for c in own]


def tokens_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens ``symbols`` make once no neighbours can merge; changes ``symbols``."""
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    pairs = zip(symbols, symbols[1:], strict=False)
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == end or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        merges += 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < end and (found := (symbols[a], symbols[b])) in ranks:
                heappush(heap, (ranks[found], a, found))
    return end - merges


def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text.

    The file must describe byte-level BPE over the matches of one pattern, and the count is
    that of the tokenizers library without tokens added around the text.  A special
    token written out in a text counts as that one token.
    """
    spec = json.loads(tokenizer_json)
    model, added = spec["model"], spec["added_tokens"]
    split, letters = spec["pre_tokenizer"]["pretokenizers"]
    if (
        model["type"] != "BPE"
        or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        or (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True)
        or (letters["type"], letters["add_prefix_space"], letters["use_regex"]) != ("ByteLevel", False, False)
        or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    ):
        raise ValueError("the tokenizer is not byte-level BPE over the matches of one pattern")
    words = regex.compile(split["pattern"]["Regex"]).findall
    specials = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
    normalizer = Tokenizer.from_str(tokenizer_json).normalizer
    ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
    of_byte, suffix = byte_letters(), model.get("end_of_word_suffix") or ""
    known: dict[str, int] = {}

    def count_word(word: str) -> int:
        symbols = [of_byte[b] for b in word.encode()]
        symbols[-1] += suffix
        return tokens_left(symbols, ranks)

    def count(text: str) -> int:
        parts = specials.split(text)
        total = len(parts) - 1
        for part in parts:
            found = words(normalizer.normalize_str(part) if normalizer else part)
            new = set(found).difference(known)
            known.update((word, count_word(word)) for word in new)
            total += sum(map(known.__getitem__, found))
            for word in new:
                if len(word) > KEPT_CHARS:
                    del known[word]
            if len(known) > KEPT_WORDS:
                known.clear()
        return total

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (in UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_path`` is a file of the tokenizers library, read where the job is planned.
    One row comes back per input row, repeated rows included.  A null text is empty and has
    no tokens.  Other columns of ``docs`` are ignored, whatever their names.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_json)
        for batch in row_blocks(batches, "text"):
            texts = batch.column("text")
            counts = [count(text) for text in texts.to_pylist()]
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column("id"), sizes, pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    schema = f"id {given.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return given.mapInArrow(run, schema).withColumnRenamed("id", id_col)

"""Byte-level BPE encoding and decoding with the tiktoken library.

The rank file is read once where the job is planned and travels to the executors
inside the task, so it need not lie on a shared disk.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import row_blocks, text_or_empty

# Contractions, words, numbers and other signs, each with an optional space before, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of SPLIT_PATTERN spans the place between a letter, number or sign and the
# white space after it, and none looks past it from the left.
SAFE_BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n\t])")

PIECE_CHARS = 1 << 16


def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at the first safe boundary after every ``size`` characters;
    encoding the pieces one by one gives the ids of the whole text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _packed_ids(coder: tiktoken.Encoding, text: str) -> bytes:
    return b"".join(np.array(coder.encode_ordinary(piece), "<u4").tobytes() for piece in pieces(text))


def _text_bytes(coder: tiktoken.Encoding, packed: bytes | None) -> bytes:
    return coder.decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame,
    rank_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode every text; returns the id and ``token_ids``, the ids packed as
    little-endian unsigned 32-bit integers.  ``with_decoded`` adds what :func:`decode` would,
    in the same pass.

    One row comes back per input row, repeated rows included.  A null or empty text
    has no ids.  Strings of special tokens are ordinary text.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    rank_file = _read(rank_path)
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoding(rank_file, pattern)
        for batch in row_blocks(batches, "text"):
            found = {"id": batch.column("id")}
            packed = [_packed_ids(coder, text) for text in batch.column("text").to_pylist()]
            found["token_ids"] = pa.array(packed, pa.binary())
            if with_decoded:
                found["decoded"] = pa.array([_text_bytes(coder, ids) for ids in packed], pa.binary())
            yield pa.record_batch(found)

    schema = f"id {given.schema['id'].dataType.simpleString()}, token_ids binary" + ", decoded binary" * with_decoded
    return given.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the raw bytes that ``token_ids`` stand for, to the frame that
    :func:`encode` returns.  Bytes are not read as UTF-8, so ids cut inside a
    character decode too.  An id outside the rank file fails the job."""
    rank_file = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoding(rank_file, pattern)
        for batch in row_blocks(batches, "token_ids"):
            texts = [_text_bytes(coder, ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")

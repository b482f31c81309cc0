"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded texts form a monoid: two neighbours join into the encoding of their
concatenation.  A text is halved until its parts are short, the parts are
encoded, and neighbours are joined on the way up.  A join encodes a window
around the boundary again and widens it until both ends lie where a token must
begin whatever surrounds it; tokens outside the window then stand as they are.
Decoding concatenates the bytes of the parts up the same tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ugraph.llm.text import batch_column

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into the pieces that are encoded each on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece always begins between a visible ASCII character and a space or line
#: break: white space stands only at the start of a piece or makes up all of it.
SURE_START = re.compile(r"(?<=[!-~])[ \n]")
LEAF_CHARS = 4096
FIRST_WINDOW = 32


class Encoded(NamedTuple):
    """A part of a text with its token ids."""
    text: str
    ids: list[int]


class Codec:
    """Encoding and decoding with one table of ranks."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.bytes = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self.bytes[rank] = token
        self.lengths = [len(b) for b in self.bytes]
        self.decimal = [str(i) for i in range(len(self.bytes))]

    def encode(self, text: str) -> list[int]:
        return self._encode_part(text).ids

    def _encode_part(self, text: str) -> Encoded:
        if len(text) <= LEAF_CHARS:
            return Encoded(text, self.encoding.encode_ordinary(text))
        middle = len(text) // 2
        return self.join(self._encode_part(text[:middle]), self._encode_part(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts together."""
        width = FIRST_WINDOW
        start, end = None, None
        while start is None or end is None:
            if start is None:
                starts = [m.start() for m in SURE_START.finditer(left.text, max(0, len(left.text) - width))]
                start = starts[-1] if starts else 0 if width >= len(left.text) else None
            if end is None:
                found = SURE_START.search(right.text, 0, width)
                end = found.start() if found else len(right.text) if width >= len(right.text) else None
            width *= 2
        window = left.text[start:] + right.text[:end]
        kept_left = len(left.ids) - self._count(reversed(left.ids), len(left.text[start:].encode()))
        dropped_right = self._count(iter(right.ids), len(right.text[:end].encode()))
        return Encoded(left.text + right.text, left.ids[:kept_left] + self.encoding.encode_ordinary(window)
                       + right.ids[dropped_right:])

    def _count(self, ids: Iterator[int], size: int) -> int:
        """How many tokens from ``ids`` make up ``size`` bytes."""
        n = 0
        while size > 0:
            size -= self.lengths[next(ids)]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def shared_ranks(spark: SparkSession, tokenizer_dir: str | None):
    """The rank file's content as a broadcast variable; under a megabyte for the known vocabularies."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to the documents, in place of ``text``.

    A null text counts as empty and gives no tokens.  Columns of the documents
    with these names are replaced.
    """
    ranks = shared_ranks(documents.sparkSession, tokenizer_dir)
    kept = [c for c in documents.columns if c not in ("text", "token_ids", "n_tokens")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            ids = [np.array(codec.encode(t.as_py() or ""), np.int32) for t in batch_column(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch_column(batch, c) for c in kept), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([len(i) for i in ids], pa.int64())], [*kept, "token_ids", "n_tokens"])

    return documents.select(*(f"`{c}`" for c in kept), "text").mapInArrow(
        run, ", ".join([*fields, "token_ids array<int>", "n_tokens long"]))


def round_trips(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return checksums of both.

    Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes).
    """
    ranks = shared_ranks(documents.sparkSession, tokenizer_dir)
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for text in batch_column(batch, "text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sums.append(hashlib.sha256(",".join(map(codec.decimal.__getitem__, ids)).encode()).hexdigest())
                text_sums.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch_column(batch, "doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()),
                 pa.array(text_sums, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    return round_trips(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir)

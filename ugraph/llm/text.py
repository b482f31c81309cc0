"""Vectorised tokens and n-gram hashes over Arrow text columns.

Operators that compare texts by their words work on 64-bit hashes.  A block of
documents is one run of bytes; word boundaries, word hashes and n-gram hashes
are computed for the whole block with numpy, without a Python loop over words.
Blocks are cut at documents, so memory is bounded by about 256 kB of text or by
the longest single document; the arrays for a block take some 50 times its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += 32
LOWER_VALUES = _lower + 1
PLAIN_VALUES = np.arange(1, 257, dtype=np.uint64)

#: Classes of bytes; 0 separates tokens, and a change of class starts a new one.
SPACED_WORDS = np.ones(256, np.uint8)
SPACED_WORDS[[32, *range(9, 14)]] = 0
#: Letters, digits and everything outside ASCII.
PLAIN_WORDS = np.zeros(256, np.uint8)
PLAIN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: Words as above, and runs of punctuation as tokens of their own.
WORDS_AND_MARKS = np.where(SPACED_WORDS == 0, 0, np.where(PLAIN_WORDS == 1, 1, 2)).astype(np.uint8)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if n <= len(_powers):
        return _powers[:n], _inverses[:n]
    size = max(n, BLOCK_BYTES + 1)
    made = []
    for base in (_BASE, _BASE_INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        made.append(np.cumprod(table, dtype=np.uint64))
    if size <= 8 * BLOCK_BYTES:  # tables for a rare huge document are not kept
        _powers, _inverses = made
    return made[0][:n], made[1][:n]


class Block(NamedTuple):
    """Rows ``lo`` to ``hi`` of a column: their bytes and where each text begins."""
    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into runs of documents of about ``limit`` bytes; null counts as empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    width = np.int64 if large else np.int32
    ends = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        hi = min(hi, len(column))
        yield Block(lo, hi, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        lo = hi


class Tokens(NamedTuple):
    """Token hashes of a block; those of document i are ``first[i]:first[i + 1]``."""
    first: np.ndarray
    hashes: np.ndarray


def tokens(block: Block, classes: np.ndarray, values: np.ndarray) -> Tokens:
    """Hash every token of a block.

    ``classes`` maps a byte to its class, ``values`` to the number hashed for
    it, which is where case folding happens.
    """
    data, offsets = block.data, block.offsets
    if len(data) == 0:
        return Tokens(np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    inside = kind[cuts[:-1]] != 0
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:-1], out=sums[1:])
    return Tokens(np.searchsorted(starts, offsets), mix((sums[ends] - sums[starts]) * inverses[starts]))


def ngrams(found: Tokens, n: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` tokens, and where those of each document begin.

    With ``short``, a document of fewer than ``n`` tokens gives its whole
    sequence as one run; without it, such a document gives none.
    """
    first, hashes = found
    count = np.diff(first)
    runs = np.maximum(count - n + 1, 0)
    if short:
        runs = np.where((count > 0) & (count < n), 1, runs)
    begin = np.concatenate([[0], np.cumsum(runs)])
    total = int(begin[-1])
    at = np.arange(total) + np.repeat(first[:-1] - begin[:-1], runs)
    out = np.zeros(total, np.uint64)
    if not short or not np.any((count > 0) & (count < n)):
        for k in range(n):
            out = (out ^ hashes[at + k]) * _MIX
            out ^= out >> _SHIFT
        return out, begin
    end = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = (out ^ np.where(at + k < end, padded[at + k], np.uint64(0))) * _MIX
        out ^= out >> _SHIFT
    return out, begin


def batch_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, giving unused Arrow memory back at the end of each task.

    Python workers live on between tasks, and would otherwise keep what their largest batches took.
    """
    def release_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return release_after

"""Benchmark passages in training texts, found by greedy string tiling.

Runs of a few shared words join documents with benchmark items.  For each such
pair the longest common runs of words are marked as tiles, longest first and
without overlap, with running Karp-Rabin hashes.  The share of an item's words
under tiles tells whether the document holds it, in whatever order its passages
stand.

The benchmark is the smaller side.  It goes to the tasks in blocks of bounded
size, and every document is held against every block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import PLAIN_VALUES, PLAIN_WORDS, Block, Tokens, batch_column, blocks, ngrams, tokens

#: Shorter common runs are not tiles; they also occur by chance.
TILE_WORDS = 4
#: Share of an item's words under tiles from which a document holds the item.
COVERAGE = 0.5
FIRST_LENGTH = 20
ITEM_BLOCK_BYTES = 8 << 20

_RADIX = 1_000_003
_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    length: int
    in_item: int
    in_text: int


def window_hashes(words: list[int | None], length: int, free: list[bool]) -> Iterator[tuple[int, int]]:
    """Start and rolling hash of every run of ``length`` free words."""
    drop = pow(_RADIX, length, _MODULUS)
    value = run = 0
    for end, word in enumerate(words):
        if word is None or not free[end]:
            value = run = 0
            continue
        value = (value * _RADIX + word) % _MODULUS
        run += 1
        if run > length:
            value = (value - words[end - length] * drop) % _MODULUS
        if run >= length:
            yield end - length + 1, value


def longest_matches(item: list[int], text: list[int | None], free_item: list[bool], free_text: list[bool],
                    length: int) -> list[Tile]:
    """Common runs of at least ``length`` free words, each extended as far as it goes."""
    places = defaultdict(list)
    for start, value in window_hashes(text, length, free_text):
        places[value].append(start)
    found = []
    for i, value in window_hashes(item, length, free_item):
        for t in places.get(value, ()):
            n = 0
            while (i + n < len(item) and t + n < len(text) and free_item[i + n] and free_text[t + n]
                   and item[i + n] == text[t + n]):
                n += 1
            if n >= length:
                found.append(Tile(n, i, t))
    return found


def greedy_tiles(item: list[int], text: list[int | None], least: int = TILE_WORDS) -> list[Tile]:
    """Cover ``item`` with runs of ``text``; None in ``text`` breaks runs.

    Searches start at long runs and get shorter, so that long tiles come first.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    tiles: list[Tile] = []
    length = max(least, min(FIRST_LENGTH, len(item)))
    while True:
        matches = longest_matches(item, text, free_item, free_text, length)
        longest = max((m.length for m in matches), default=0)
        if longest > 2 * length:
            length = longest
            continue
        for n, i, t in sorted(matches, key=lambda m: (-m.length, m.in_item, m.in_text)):
            if all(free_item[i:i + n]) and all(free_text[t:t + n]):
                free_item[i:i + n] = free_text[t:t + n] = [False] * n
                tiles.append(Tile(n, i, t))
        if not matches:  # else what the tiles have cut short is found again, at its new length
            if length == least:
                return tiles
            length = max(least, length // 2)


def caseless_blocks(column: pa.Array) -> Iterator[Block]:
    """Blocks of a text column without differences of case, in any script; ``ß`` equals ``SS``."""
    for lo, hi, *_ in blocks(column):
        texts = column.slice(lo, hi - lo).cast(pa.binary())  # bytes that are no characters must not stop the job
        folded = [(t.as_py() or b"").decode(errors="replace").casefold() for t in texts]
        for block in blocks(pa.array(folded, pa.large_string())):
            yield block._replace(lo=lo + block.lo, hi=lo + block.hi)


class Benchmark:
    """Words and seeds of a block of items."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words = ids, []
        seeds, owners, offsets = [], [], []
        for block in caseless_blocks(pa.array(texts, pa.string())):
            found = tokens(block, PLAIN_WORDS, PLAIN_VALUES)
            runs, begin = ngrams(found, TILE_WORDS, short=False)
            seeds.append(runs)
            owners.append(np.repeat(np.arange(block.lo, block.hi), np.diff(begin)))
            offsets.append(np.arange(len(runs)) - np.repeat(begin[:-1], np.diff(begin)))
            self.words += [found.hashes[a:b].tolist() for a, b in zip(found.first, found.first[1:])]
        seeds, owners, offsets = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, owners, offsets))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.offsets = seeds[order].astype(np.uint64), owners[order], offsets[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> np.uint64(44)] = True

    def held_items(self, found: Tokens, runs: np.ndarray, begin: np.ndarray, coverage: float) -> Iterator[tuple]:
        """Document number, item number, coverage and tiles of every item that a document of the block holds."""
        at = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
        lo, hi = np.searchsorted(self.seeds, runs[at], "left"), np.searchsorted(self.seeds, runs[at], "right")
        at, lo, hi = at[hi > lo], lo[hi > lo], hi[hi > lo]
        shared: dict[tuple[int, int], tuple[set, list]] = {}
        for place, document, a, b in zip(at.tolist(), (np.searchsorted(begin, at, "right") - 1).tolist(), lo.tolist(), hi.tolist()):
            for k in range(a, b):
                in_item, in_text = shared.setdefault((document, int(self.owners[k])), (set(), []))
                in_item.add(int(self.offsets[k]))
                if not in_text or in_text[-1] != place - begin[document]:
                    in_text.append(int(place - begin[document]))
        for (document, item), (in_item, in_text) in shared.items():
            words = self.words[item]
            reachable = {i + k for i in in_item for k in range(TILE_WORDS)}
            if len(reachable) < coverage * len(words):
                continue
            own = found.hashes[found.first[document]:found.first[document + 1]]
            tiles = greedy_tiles(words, _shared_runs(own, in_text, len(words) // TILE_WORDS))
            covered = sum(t.length for t in tiles) / len(words)
            if covered >= coverage:
                yield document, item, covered, len(tiles)


def _shared_runs(words: np.ndarray, seeds: list[int], copies: int) -> list[int | None]:
    """The parts of a text that seeds cover, apart from each other.

    No tile can lie outside them.  Of equal parts, as many stay as an item has
    room for tiles.
    """
    out: list[int | None] = []
    seen: dict[tuple, int] = defaultdict(int)
    start = previous = seeds[0]
    for seed in [*seeds[1:], None]:
        if seed is not None and seed <= previous + TILE_WORDS:
            previous = seed
            continue
        part = tuple(words[start:previous + TILE_WORDS].tolist())
        seen[part] += 1
        if seen[part] <= copies:
            out += [*part, None]
        start = previous = seed
    return out


def item_blocks(benchmark: DataFrame) -> Iterator:
    """The benchmark as broadcast variables of about ``ITEM_BLOCK_BYTES`` of text each."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = 1 + size // ITEM_BLOCK_BYTES
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))


def _held(batches: Iterator[pa.RecordBatch], items: tuple, coverage: float) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Each batch with row number, item id, coverage and tiles of what its texts hold."""
    benchmark = Benchmark(*items)
    for batch in batches:
        rows = []
        for block in caseless_blocks(batch_column(batch, "text")):
            found = tokens(block, PLAIN_WORDS, PLAIN_VALUES)
            runs, begin = ngrams(found, TILE_WORDS, short=False)
            rows += [(block.lo + d, benchmark.ids[i], c, n) for d, i, c, n in benchmark.held_items(found, runs, begin, coverage)]
        yield batch, rows


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words
    under tiles) and ``n_tiles``.  Words are runs of letters, digits and
    characters beyond ASCII, compared without regard to case in any script.
    Null and empty texts hold nothing; items of fewer than ``TILE_WORDS`` words
    are too short to be told from chance and are held by nothing.
    """
    doc_key, item_key = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    schema = f"doc_id {doc_key.simpleString()}, item_id {item_key.simpleString()}, coverage double, n_tiles long"
    result = None
    for items in item_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch, rows in _held(batches, items.value, coverage):
                at, ids, covered, tiles = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch_column(batch, "doc_id").take(pa.array(at, pa.int64())), pa.array(ids, item_type),
                     pa.array(covered, pa.float64()), pa.array(tiles, pa.int64())],
                    ["doc_id", "item_id", "coverage", "n_tiles"])

        found = documents.select("doc_id", "text").mapInArrow(run, schema)
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for items in item_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch, rows in _held(batches, items.value, coverage):
                keep = np.ones(batch.num_rows, bool)
                keep[[at for at, *_ in rows]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

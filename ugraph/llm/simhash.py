"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints link when they differ in two bits or fewer.  Sorted by their rank
in the Gray code, neighbours share most of their bits, so a run of them is
described by the bits that all its members have in common.  These shared
patterns move up into inner nodes; a node keeps only what its parent does not
already say.  A search carries the differences that it has met so far down the
tree and leaves out every group that brings them above two.

The index spans the cluster in two tiers.  The leaves of the upper tier are runs
of up to ``LEAF`` fingerprints; their patterns, 24 bytes a leaf, are all that
every task holds.  A fingerprint goes down the upper tier and travels to each
pair of leaves that can hold a link of its own.  Each pair is searched by itself
with a lower tier of the same kind, so no task holds more than two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import batch_column
from ugraph.operators.components import connected_components
from ugraph.operators.skew import FREQUENT_SHARE, attach_values
from ugraph.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
#: Fingerprints in a leaf of the upper tier.
LEAF = 1 << 15
#: Children of an inner node.
FANOUT = 8
QUERIES_AT_ONCE = 2048
SHINGLES_AT_ONCE = 1 << 16

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_TOP = np.uint64(1 << 63)


def fingerprint(text: bytes) -> int:
    """The SimHash of all three-word shingles of a text, repeats included; 0 without words.

    A-Z count as lower case, and words are what ASCII white space separates.
    """
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words] if words else []
    total = max(len(words) - SHINGLE_WORDS + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[lo:lo + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def gray_place(fingerprints: np.ndarray) -> np.ndarray:
    """The rank of each fingerprint in the Gray code, as signed numbers in the same order."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return (rank ^ _TOP).view(np.int64)


def at_place(places: np.ndarray) -> np.ndarray:
    """The fingerprints of Gray ranks."""
    rank = places.view(np.uint64) ^ _TOP
    return rank ^ (rank >> np.uint64(1))


class GrayIndex:
    """A tree over nodes in Gray order, each a pattern ``bits`` that holds where ``common`` is set."""

    def __init__(self, bits: np.ndarray, common: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(bits) > 1:
            starts = np.arange(0, len(bits), FANOUT)
            every = np.bitwise_and.reduceat(bits | ~common, starts)
            some = np.bitwise_or.reduceat(bits & common, starts)
            shared = np.bitwise_and.reduceat(common, starts) & ~(every ^ some)
            own = common & ~np.repeat(shared, FANOUT)[:len(bits)]
            self.levels.append((bits, own))
            bits, common = some & shared, shared
        self.levels.append((bits, common))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) that differ in two bits or fewer where the node's pattern holds."""
        for lo in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[lo:lo + QUERIES_AT_ONCE]
            query, node = np.arange(len(part)), np.zeros(len(part), np.int64)
            differ = np.zeros(len(part), np.uint8)
            for depth, (bits, own) in enumerate(reversed(self.levels)):
                if depth:
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, differ = np.repeat(query, FANOUT), np.repeat(differ, FANOUT)
                    inside = node < len(bits)
                    query, node, differ = query[inside], node[inside], differ[inside]
                differ = differ + np.bitwise_count((part[query] ^ bits[node]) & own[node])
                near = differ <= MAX_BITS
                query, node, differ = query[near], node[near], differ[near]
            yield query + lo, node


def joined(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` items the least item that the links connect it to."""
    least = np.arange(size)
    for a, b in links:
        while True:
            x, y = least[a], least[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(least[least], least):
                least = least[least]
    return least


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``place``, the Gray rank of the fingerprint, of every row."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py() or b"") for t in batch_column(batch, "text").cast(pa.binary())]
            places = gray_place(np.array(made, np.uint64))
            yield pa.RecordBatch.from_arrays([batch_column(batch, "doc_id"), pa.array(places)], ["doc_id", "place"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, place long")


def leaf_patterns(places: DataFrame, leaf: int) -> DataFrame:
    """Cut sorted places into runs of up to ``leaf``: the ``first`` place, shared ``bits`` and where they are ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pattern(run: np.ndarray) -> pa.RecordBatch:
            bits = at_place(run)
            every, some = np.bitwise_and.reduce(bits), np.bitwise_or.reduce(bits)
            row = np.array([run.view(np.uint64)[0], every, ~(every ^ some)]).view(np.int64)
            return pa.RecordBatch.from_arrays([row[i:i + 1] for i in range(3)], ["first", "bits", "common"])

        kept = np.zeros(0, np.int64)
        for batch in batches:
            kept = np.concatenate([kept, batch_column(batch, "place").to_numpy()])
            while len(kept) >= leaf:
                yield pattern(kept[:leaf])
                kept = kept[leaf:]
        if len(kept):
            yield pattern(kept)

    return places.mapInArrow(run, "first long, bits long, common long")


def link_fingerprints(places: DataFrame, leaf: int = LEAF) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct ``place`` values that two bits or fewer connect."""
    spark = places.sparkSession
    places = places.repartitionByRange("place").sortWithinPartitions("place").checkpoint()
    leaves = leaf_patterns(places, leaf).toArrow().sort_by("first")
    first, bits, common = (leaves[c].to_numpy() for c in ("first", "bits", "common"))
    upper = spark.sparkContext.broadcast((first, bits.view(np.uint64), common.view(np.uint64)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, bits, common = upper.value
        index = GrayIndex(bits & common, common)
        for batch in batches:
            own = batch_column(batch, "place").to_numpy()
            home = np.searchsorted(first, own, "right") - 1
            for query, other in index.search(at_place(own)):
                a, b = np.minimum(home[query], other), np.maximum(home[query], other)
                order = np.lexsort((query, b, a))
                a, b, sent = a[order], b[order], own[query[order]]
                cuts = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
                packed = [sent[i:j].tobytes() for i, j in zip(cuts, [*cuts[1:], len(sent)])]
                yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(packed, pa.binary())],
                                                 ["a", "b", "places"])

    def search(table: pa.Table) -> pa.Table:
        members = np.unique(np.concatenate([np.frombuffer(p.as_buffer(), np.int64) for p in table["places"]]))
        index = GrayIndex(at_place(members), np.full(len(members), _ALL))
        least = joined(len(members), index.search(at_place(members)))
        led = np.flatnonzero(least != np.arange(len(members)))
        return pa.table({"a": members[led], "b": members[least[led]]})

    # A fixed number of partitions: the pairs are few bytes but much work.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (places.mapInArrow(send, "a long, b long, places binary").repartition(tasks, "a", "b")
            .groupBy("a", "b").applyInArrow(search, "a long, b long"))


def group_by_fingerprint(documents: DataFrame, leaf: int = LEAF) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the least ``doc_id`` of the group) for every row.  Null,
    empty and blank texts have fingerprint zero and are linked like any other.
    Rows without ``doc_id`` take part, but name no group; repeated rows stay.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = fingerprints(documents).checkpoint()
    distinct = rows.groupBy("place").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).checkpoint()
    linked = connected_components(link_fingerprints(distinct.select("place"), leaf), "a", "b")
    often = F.col("n") > max(1, int(rows.count() * FREQUENT_SHARE))
    labelled = (distinct.join(linked.withColumnRenamed("id", "place"), "place", "left")
                .select("place", "least", "n", F.coalesce("component", "place").alias("component"))).checkpoint()
    groups = labelled.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("n").alias("n"))
    named = attach_values(labelled.select("place", "component", F.col("n").alias("rows")), groups, "component", often)
    value = named.select("place", "component_id", F.col("rows").alias("n"))
    rank = F.col("place").bitwiseXOR(F.lit(-1 << 63))
    return (attach_values(rows, value, "place", often)
            .select("doc_id", F.lower(F.lpad(F.hex(rank.bitwiseXOR(F.shiftrightunsigned(rank, 1))), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return group_by_fingerprint(spark.read.parquet(f"{tables_dir}/documents.parquet"))

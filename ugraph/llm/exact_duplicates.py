"""Exact duplicates, by a minimal perfect hash over the distinct digests seen so far.

The index has one row for each leaf, a range of digests that holds a few of
them.  A leaf of n digests has n slots and a seed under which each digest falls
into a slot of its own.  A slot holds the full digest and where the row that
stays is found.  Looking a text up reads one leaf and one slot, and compares
the digest in it byte for byte, so a text that was never seen is told apart.

Leaves are rows of a table: building and reading the index are ordinary
shuffles, and a digest that a third of all rows share is one slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.rows import pack_columns, unpack_columns
from ugraph.llm.text import batch_column
from ugraph.session import ensure_checkpoint_dir

DIGESTS_PER_LEAF = 4
_PRIME = (1 << 31) - 1
_LEAF_RANGE = 1 << 48


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def with_digest(documents: DataFrame) -> DataFrame:
    """Add ``_digest`` (SHA-256 in hex of the normalised text) and ``_length`` (code points of the original)."""
    return documents.withColumns({"_digest": F.sha2(normalised(F.col("text")), 256),
                                  "_length": F.length(F.coalesce("text", F.lit("")))})


def _number(digest: Column, start: int, digits: int) -> Column:
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("long")


def _leaf(digest: Column, leaves: int) -> Column:
    """Digests are uniform, so equal ranges of them hold about equally many."""
    return F.floor(_number(digest, 1, 12) / F.lit(_LEAF_RANGE / leaves)).cast("long")


def find_seeds(first: list[list[int]], second: list[list[int]]) -> list[int]:
    """For each leaf the least seed that puts its n keys into n different slots."""
    out = []
    for a, b in zip(first, second):
        n = len(a)
        seed = 0
        if n > 6:  # many trials: test a thousand seeds at a time
            x, y = np.array(a, np.int64)[:, None], np.array(b, np.int64)[:, None]
            while True:
                slots = (x + np.arange(seed, seed + 1024) * y) % _PRIME % n
                good = np.flatnonzero(np.bitwise_or.reduce(np.int64(1) << slots, axis=0) == (1 << n) - 1)
                if len(good):
                    seed += int(good[0])
                    break
                seed += 1024
        else:
            while len({(p + seed * q) % _PRIME % n for p, q in zip(a, b)}) < n:
                seed += 1
        out.append(seed)
    return out


def build_index(history: DataFrame, leaves: int) -> DataFrame:
    """The index over the distinct digests of ``history`` (rows of ``with_digest``).

    The row that stays for a digest has the longest original text, then the
    smallest ``doc_id``; a null ``doc_id`` comes last.
    """
    best = F.struct((-F.col("_length")).alias("shortness"), F.col("doc_id").isNull().alias("nameless"),
                    F.col("doc_id").alias("keep_id"))
    digests = history.groupBy("_digest").agg(F.min(best).alias("best"), F.count("*").alias("size"))
    slot = F.struct(_number(F.col("_digest"), 13, 7).alias("a"), _number(F.col("_digest"), 21, 7).alias("b"),
                    F.col("_digest").alias("digest"), F.col("best.keep_id").alias("keep_id"), "size")
    filled = (digests.groupBy(_leaf(F.col("_digest"), leaves).alias("leaf"))
              .agg(F.sort_array(F.collect_list(slot)).alias("keys")))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_seeds(batch_column(batch, "a").to_pylist(), batch_column(batch, "b").to_pylist())
            yield pa.RecordBatch.from_arrays([batch_column(batch, "leaf"), pa.array(found, pa.int64()),
                                              batch_column(batch, "keys")], ["leaf", "seed", "keys"])

    key_type = filled.schema["keys"].dataType.simpleString()
    seeded = (filled.select("leaf", F.col("keys.a").alias("a"), F.col("keys.b").alias("b"), "keys")
              .mapInArrow(seeds, f"leaf long, seed long, keys {key_type}"))
    by_slot = F.array_sort(F.transform("keys", lambda k: F.struct(
        _slot(k["a"], k["b"], F.col("seed"), F.size("keys")).alias("slot"), k["digest"].alias("digest"),
        k["keep_id"].alias("keep_id"), k["size"].alias("size"))))
    return seeded.select("leaf", "seed", by_slot.alias("slots"))


def _slot(a: Column, b: Column, seed: Column, n: Column) -> Column:
    return ((a + seed * b) % _PRIME % n).cast("int")


def look_up(documents: DataFrame, index: DataFrame, leaves: int) -> DataFrame:
    """Add ``_found`` to rows of ``with_digest``: the slot that holds their digest, or null."""
    rows = documents.withColumn("_leaf", _leaf(F.col("_digest"), leaves))
    joined = rows.join(index.withColumnsRenamed({"leaf": "_leaf", "seed": "_seed", "slots": "_slots"}), "_leaf", "left")
    at = _slot(_number(F.col("_digest"), 13, 7), _number(F.col("_digest"), 21, 7), F.col("_seed"), F.size("_slots"))
    return (joined.withColumn("_found", F.get("_slots", at))
            .withColumn("_found", F.when(F.col("_found.digest") == F.col("_digest"), F.col("_found")))
            .drop("_leaf", "_seed", "_slots"))


def leaves_for(rows: int) -> int:
    return max(1, rows // DIGESTS_PER_LEAF)


def group_duplicates(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Assign every document to the row that stays for its text.

    Texts are equal when they differ in white space only.  With ``history``,
    documents whose text occurs there are repeats of the row kept there; the
    others group among themselves.  Without it the documents are their own
    history.  Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for
    every row.  All null and blank texts are equal.  A row that repeats both
    text and ``doc_id`` of the one that stays is marked as kept as well.
    """
    rows = with_digest(documents.select("doc_id", "text")).drop("text")
    leaves = leaves_for((history or documents).count())
    past = rows if history is None else with_digest(history.select("doc_id", "text")).drop("text")
    found = look_up(rows, build_index(past, leaves), leaves)
    repeats = found.select("doc_id", F.col("_found.keep_id").alias("keep_id"), F.col("_found.size").alias("group_size"),
                           "_digest", F.col("_found").isNotNull().alias("_known"))
    if history is None:
        return _decided(repeats, F.lit(True))
    new = found.where("_found IS NULL").select("doc_id", "_digest", "_length")
    leaves = leaves_for(documents.count())
    grouped = look_up(new, build_index(new, leaves), leaves)
    fresh = grouped.select("doc_id", F.col("_found.keep_id").alias("keep_id"),
                           F.col("_found.size").alias("group_size"), "_digest")
    return _decided(repeats.where("_known"), F.lit(False)).unionByName(_decided(fresh, F.lit(True)))


def _decided(rows: DataFrame, may_stay: Column) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size",
                       (may_stay & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                       F.col("_digest").alias("text_sha256"))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without repeats of a text, all columns kept.

    Of rows that share both text and ``doc_id``, one stays.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = with_digest(pack_columns(documents))
    leaves = leaves_for(documents.count())
    index = build_index(rows.select("doc_id", "_digest", "_length"), leaves).checkpoint()
    kept = (look_up(rows, index, leaves)
            .where(F.col("doc_id").eqNullSafe(F.col("_found.keep_id"))))
    ids_repeat = documents.groupBy("doc_id").count().where("count > 1").limit(1).count()
    if ids_repeat:
        kept = kept.dropDuplicates(["_digest"])
    return unpack_columns(kept, documents.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document's text."""
    return group_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Quality filtering by importance resampling.

Two generative models over hashed n-grams are estimated, one from target texts
and one from the whole raw corpus.  A document's importance weight is the ratio
of its probabilities under the two.  Adding Gumbel noise to the log weights and
keeping the largest draws documents in proportion to their weights, without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import WORDS_AND_MARKS, PLAIN_VALUES, Block, batch_column, blocks, ngrams, tokens
from ugraph.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
#: Share of the documents that is drawn.
SHARE = 0.8
#: Ids of target documents go to every task in blocks of about this size, so the texts of the corpus stay where they are.
TARGET_BLOCK_BYTES = 32 << 20
#: A document's log weight is its mean over n-grams, times this many n-grams:
#: with the plain sum, only length would matter.
EFFECTIVE_NGRAMS = 200.0


def ngram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, punctuation runs and pairs of them, and the document of each."""
    found = tokens(block, WORDS_AND_MARKS, PLAIN_VALUES)
    pairs, begin = ngrams(found, 2, short=False)
    documents = np.arange(len(block.offsets) - 1)
    return (np.concatenate([found.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(
        [np.repeat(documents, np.diff(found.first)), np.repeat(documents, np.diff(begin))])


def count_ngrams(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts by bucket over all of ``documents``, and over those where ``target`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            wanted = np.array(batch_column(batch, "target").fill_null(False))
            for block in blocks(batch_column(batch, "text")):
                bucket, document = ngram_buckets(block)
                raw += np.bincount(bucket, minlength=BUCKETS)
                target += np.bincount(bucket[wanted[block.lo:block.hi][document]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         ["bucket", "raw", "target"])

    counted = (documents.select("text", "target").mapInArrow(run, "bucket long, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    out = np.zeros((2, BUCKETS), np.int64)
    for r in counted.collect():  # at most BUCKETS rows
        out[:, r["bucket"]] = r["raw"], r["target"]
    return out[0], out[1]


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket, smoothed by half a count."""
    p, q = target + 0.5, raw + 0.5
    return np.log(p / p.sum()) - np.log(q / q.sum())


def importance_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; texts without words weigh 0 n-grams, which is least."""
    key = documents.schema["doc_id"].dataType.simpleString()
    least = float(ratios.min()) * EFFECTIVE_NGRAMS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.full(batch.num_rows, least)
            for block in blocks(batch_column(batch, "text")):
                bucket, document = ngram_buckets(block)
                n = block.hi - block.lo
                count = np.bincount(document, minlength=n)
                total = np.bincount(document, ratios[bucket], minlength=n)
                here = weights[block.lo:block.hi]
                here[count > 0] = EFFECTIVE_NGRAMS * total[count > 0] / count[count > 0]
            yield pa.RecordBatch.from_arrays([batch_column(batch, "doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, log_weight double")


def count_models(documents: DataFrame, target_ids: DataFrame, block_bytes: int = TARGET_BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts by bucket over all of ``documents``, and over all that ``target_ids`` names.

    The corpus is read once, and the texts of the target once more for each
    further block of ids.
    """
    ids = target_ids.select("doc_id").distinct()
    size = ids.agg(F.coalesce(F.sum(F.octet_length(F.col("doc_id").cast("string"))), F.lit(0))).first()[0]
    count = 1 + size // block_bytes
    raw = target = None
    for number in range(count):
        block = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(count)) == number).withColumn("target", F.lit(True))
        counted = count_ngrams(documents.select("doc_id", "text").join(F.broadcast(block), "doc_id", "inner" if number else "left"))
        raw, target = (raw, target + counted[1]) if number else counted
    return raw, target


def resample(documents: DataFrame, target_ids: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents, those most like the target texts first.

    ``target_ids`` (``doc_id``) names the documents that serve as target.  The
    target model counts all of them, the raw model the whole corpus.
    Returns ``doc_id``, ``log_weight`` and ``draw`` (log weight plus Gumbel
    noise) of the documents drawn.  The noise depends on ``seed`` and
    ``doc_id`` only, so a repeated run draws the same.  A null text counts as
    empty and is drawn last.  Without a target, all weights are near 0 and the
    draw is uniform.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    raw, target = count_models(documents, target_ids)
    weights = importance_weights(documents, log_ratios(raw, target if target.any() else raw))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    return largest(drawn, "draw", int(round(share * drawn.count())))


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest values of ``column``; rows that tie with the last stay too.

    The bound is found by halving the interval of values and counting, so no
    task has to sort or hold the rows that are kept.
    """
    if k <= 0:
        return rows.limit(0)
    low, high, n = rows.agg(F.min(column), F.max(column), F.count("*")).first()
    if k >= n:
        return rows
    steps = 64
    while low < high:
        width = (high - low) / steps
        bounds = [low + width * i for i in range(1, steps)]
        counts = rows.agg(*(F.count_if(F.col(column) >= b) for b in bounds)).first()
        enough = [b for b, c in zip(bounds, counts) if c >= k]
        narrower = (max([low, *enough]), min([high, *(b for b, c in zip(bounds, counts) if c < k)]))
        if narrower == (low, high) or k in counts:
            low = bounds[list(counts).index(k)] if k in counts else low
            break
        low, high = narrower
    return rows.where(F.col(column) >= low)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents by their likeness to those labelled as good."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return resample(documents, labels.where("quality = 1"))

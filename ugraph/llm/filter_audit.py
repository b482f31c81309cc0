"""What each text filter removes, in every order in which the filters could run.

A document fails some of the five filters, its *mask*.  In a given order the
first filter of the mask removes it.  All orders that begin alike are one
interval in the lexicographic ranking of the 120 orders (their Lehmer ranks), so
a mask's removals at a step are a few intervals.  Counts are added where an
interval begins and taken off where it ends; one running sum over the ranks then
gives the removals of every order.  Documents are read once, whatever the number
of orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ugraph.session import ensure_checkpoint_dir

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
_SPACE = " \t\n\x0b\f\r"
_COUNTS = ("removed", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """The mask of filters A to D that a text fails, bit 0 for A.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 %
    capitals A-Z; D: holds one of ``#$%&*|``.
    """
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.transform(F.array(words), lambda w: (
        F.when(F.size(w) < 100, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < 80 * F.size(w), 2).otherwise(0)
        + F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)))[0]


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """``(mask, step, rank, sign)``: from ``rank`` on, orders do (+1) or no longer do (-1) remove the mask at ``step``."""
    ends = []
    for step in range(1, len(FILTERS) + 1):
        span = factorial(len(FILTERS) - step)
        for number, start in enumerate(permutations(range(len(FILTERS)), step)):
            passed, last = sum(1 << f for f in start[:-1]), 1 << start[-1]
            for mask in range(1, 1 << len(FILTERS)):
                if mask & last and not mask & passed:
                    ends += [(mask, step, number * span, 1), (mask, step, (number + 1) * span, -1)]
    return ends


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask``: ``n``, and how many are labelled ``good`` and ``toxic``.

    Filter E fails a text that a smaller ``doc_id`` has too.  Equal texts are
    told apart by their SHA-256 and counted before they meet, so a text that
    stands in a third of all rows is a few rows when its least id is found.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_by_text(text).alias("mask"),
                            F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256))).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = (read.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n")))
    texts = (rows.groupBy("digest", *kind)
             .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least")))
    # A text without an id has no digest: it repeats nothing.
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    fresh = F.when(F.col("digest").isNull(), F.col("n")).when(F.col("least.doc_id") == first, F.col("least.n")).otherwise(0)
    split = texts.select(*kind, "n", fresh.alias("fresh")).groupBy(kind).agg(F.sum("n").alias("n"), F.sum("fresh").alias("fresh"))
    both = F.explode(F.array(F.struct(F.col("mask").alias("mask"), F.col("fresh").alias("n")),
                             F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("fresh")).alias("n"))))
    return (split.select("part", "good", "toxic", both.alias("m")).groupBy("part", F.col("m.mask").alias("mask"))
            .agg(F.sum("m.n").alias("n"), F.sum(F.col("m.n") * F.col("good")).alias("good"),
                 F.sum(F.col("m.n") * F.col("toxic")).alias("toxic")))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Removals per ``part`` (the language), order of filters and step.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A null
    text counts as empty and a null language as the part ``""``.  A document is
    good or toxic if any of its label rows says so.  Rows that share a
    ``doc_id`` do not repeat each other.  Without documents there are no rows.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    masks = count_masks(documents, labels).checkpoint()
    # Tables of fixed size: the ends of all intervals, and the filter at each step of each order.
    ends = spark.createDataFrame(removal_intervals(), "mask int, step int, rank int, sign int")
    steps = spark.createDataFrame([(r, s + 1, order, FILTERS.index(f)) for r, order in enumerate(ORDERS)
                                   for s, f in enumerate(order)], "rank int, step int, filter_order string, filter int")
    totals = masks.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*(F.sum(F.expr(f"if(mask & {1 << f} != 0, n, 0)")) for f in range(5))).alias("failing"),
        F.array(*(F.sum(F.expr(f"if(mask = {1 << f}, n, 0)")) for f in range(5))).alias("only"))
    changes = (masks.join(F.broadcast(ends), "mask").groupBy("part", "step", "rank")
               .agg(*(F.sum(F.col(c) * F.col("sign")).alias(name) for c, name in zip(("n", "good", "toxic"), _COUNTS))))
    every_rank = totals.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))))
    cells = every_rank.join(F.broadcast(steps), "rank").join(changes, ["part", "step", "rank"], "left").fillna(0, _COUNTS)
    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    summed = cells.withColumns({c: F.sum(c).over(along_ranks) for c in _COUNTS})
    so_far = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    of_filter = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return summed.select(
        "part", "filter_order", "step", (F.col("total") - so_far).alias("kept"), "removed",
        (F.get("failing", "filter") - F.col("removed")).alias("redundant"), F.get("only", "filter").alias("unique_fails"),
        "good_lost", "toxic_lost", of_filter.alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from the documents of each language, in every order."""
    return audit_filters(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))

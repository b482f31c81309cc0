"""Parsing triangle answers saved by earlier runs.

A saved label is valid when, split on commas and trimmed, it has exactly
three fields, each all digits, that are distinct as numbers.  The ids are
sorted numerically into ``a < b < c`` and the label is rewritten as
``"a,b,c"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def typed_triangles(answers: DataFrame) -> DataFrame:
    """The rows with a valid label ``triangle``: ``a, b, c``, the rewritten label, then the other columns."""
    others = [c for c in answers.columns if c != "triangle"]
    parts = F.transform(F.split(F.col("triangle"), ","), lambda s: F.trim(s))
    ids = F.transform(parts, lambda s: s.try_cast("bigint"))
    x = answers.select(*others, parts.alias("_parts"), ids.alias("_ids"))
    valid = ((F.size("_parts") == 3) & F.forall("_parts", lambda s: s.rlike(r"^[0-9]+$"))
             & F.forall("_ids", lambda v: v.isNotNull())
             & (F.size(F.array_distinct("_ids")) == 3))
    s = F.array_sort("_ids")
    return (x.filter(F.coalesce(valid, F.lit(False)))
            .select(F.get(s, 0).alias("a"), F.get(s, 1).alias("b"), F.get(s, 2).alias("c"),
                    F.array_join(s.cast("array<string>"), ",").alias("triangle"), *others))


def parse_saved_triangles(saved: DataFrame) -> DataFrame:
    """Valid saved rows: result_id, run_id, rank, a, b, c, triangle, triangle_prob.

    Identical repeated rows (same ``result_id``) count once; scores are kept
    exactly as stored.
    """
    return typed_triangles(saved.dropDuplicates(["result_id"])).select(
        "result_id", "run_id", "rank", "a", "b", "c", "triangle", "triangle_prob")


def known_triangles(saved: DataFrame) -> DataFrame:
    """Distinct valid saved triangles ``a, b, c``."""
    return parse_saved_triangles(saved).select("a", "b", "c").distinct()

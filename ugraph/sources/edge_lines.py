"""Parsing delivered text edge files (``file, line_no, line``) into edges.

Rules, applied to each line:

* drop one trailing carriage return, trim outer white space;
* blank lines and the header ``src,dst,probability`` are *skipped*;
* split on commas, ignore fields after the third, trim each field;
* *reject* with the first reason that applies: ``fields`` (fewer than three
  fields, or an empty src or dst), ``probability`` (not a decimal number;
  ``nan`` and ``inf`` are not numbers), ``range`` (below 0 or above 1),
  ``loop`` (src equals dst);
* everything else is *accepted*.  Ids stay text, compared case-sensitively
  in code-point order, so ``"10" < "9"``.

A delivery may repeat a ``(file, line_no)``.  Repeats change no edge, whose
highest probability is kept, so only the quarantine and the audit remove them:
after parsing, when rejected lines alone or short columns are left to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ugraph.functions.numbers import is_decimal
from ugraph.operators.edges import merge_repeats

HEADER = "src,dst,probability"

STATUS_ACCEPTED = "accepted"
STATUS_SKIPPED = "skipped"
STATUS_REJECTED = "rejected"
REASONS = ("fields", "probability", "range", "loop")


def _trimmed(c: Column) -> Column:
    """Without white space at either end: space, tab, line feed, vertical tab, form feed, carriage return."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: ``file, line_no, line, status, reason, src, dst, probability``.

    ``src``, ``dst`` and ``probability`` are set on accepted lines only.
    """
    text = _trimmed(F.col("line"))
    parts = F.split(text, ",")
    src, dst, ptext = (_trimmed(F.get(parts, i)) for i in range(3))
    x = lines.select("file", "line_no", "line", text.alias("_t"), F.size(parts).alias("_n"),
                     src.alias("_src"), dst.alias("_dst"), ptext.alias("_p"))
    p = F.when(is_decimal(F.col("_p")), F.col("_p").try_cast("double"))
    x = x.withColumn("_pv", p)
    skipped = (F.col("_t") == "") | (F.col("_t") == HEADER)
    reason = (F.when(skipped, F.lit(None))
              .when((F.col("_n") < 3) | (F.col("_src") == "") | (F.col("_dst") == ""), F.lit("fields"))
              .when(F.col("_pv").isNull(), F.lit("probability"))
              .when((F.col("_pv") < 0) | (F.col("_pv") > 1), F.lit("range"))
              .when(F.col("_src") == F.col("_dst"), F.lit("loop")))
    status = (F.when(skipped, F.lit(STATUS_SKIPPED))
              .when(reason.isNotNull(), F.lit(STATUS_REJECTED))
              .otherwise(F.lit(STATUS_ACCEPTED)))
    ok = status == STATUS_ACCEPTED
    return x.select("file", "line_no", "line", status.alias("status"), reason.alias("reason"),
                    F.when(ok, F.col("_src")).alias("src"), F.when(ok, F.col("_dst")).alias("dst"),
                    F.when(ok, F.col("_pv")).alias("probability"))


def accepted_edges(classified: DataFrame) -> DataFrame:
    """Accepted lines as oriented rows ``src < dst`` (text order); repeats kept."""
    return (classified.filter(F.col("status") == STATUS_ACCEPTED)
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "probability"))


def text_graph(classified: DataFrame) -> DataFrame:
    """One row per unordered pair with its highest accepted probability."""
    return merge_repeats(accepted_edges(classified))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: ``file, line_no, line, reason`` of every rejected line, repeats once."""
    return (classified.filter(F.col("status") == STATUS_REJECTED)
            .select("file", "line_no", "line", "reason").dropDuplicates(["file", "line_no"]))


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, accepted, skipped and rejected counts, repeats once."""
    s = F.col("status")
    return (classified.select("file", "line_no", "status").dropDuplicates(["file", "line_no"])
            .groupBy("file").agg(
                F.count("*").alias("lines"),
                F.count_if(s == STATUS_ACCEPTED).alias("accepted"),
                F.count_if(s == STATUS_SKIPPED).alias("skipped"),
                F.count_if(s == STATUS_REJECTED).alias("rejected")))

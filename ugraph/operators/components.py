"""Connected components by alternating star operations on the edge table.

In each round every vertex hangs its neighbours below the least vertex around
it, first the larger neighbours and then the smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014).  Paths shrink by
more than half a round, so the rounds grow with the logarithm of the longest
path.  Only one count and one checksum a round reach the Python driver.

A vertex that stands in very many pairs does not gather them in one task: its
minimum is combined before the shuffle and broadcast back.  At most 2,000
vertices can stand in more than a thousandth of the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ugraph.session import LoopTable, ensure_checkpoint_dir

_AROUND = {
    "larger": "SELECT v AS id, u AS other FROM {pairs} UNION ALL SELECT u, v FROM {pairs}",
    "smaller": "SELECT v AS id, u AS other FROM {pairs}",
}
# Rows of a vertex that is broadcast get a number of their own, so that the second join leaves them spread.  On its
# other side that number is 0, computed from a column: a plain 0 would be taken out of the join's keys.
_HANG = """
WITH around AS (%s),
least AS (SELECT id, least(id, min(other)) AS least, count(*) AS n FROM around GROUP BY id),
below AS (
  SELECT /*+ BROADCAST(few) */ around.id, other, few.least AS known, if(few.id IS NULL, 0, 1 + pmod(hash(other), 1048576)) AS spread
  FROM around LEFT JOIN (SELECT * FROM least WHERE n > {limit}) few ON around.id = few.id)
SELECT DISTINCT v, u FROM (
  SELECT other AS v, coalesce(known, many.least) AS u, below.id
  FROM below LEFT JOIN (SELECT *, if(n < 0, 1, 0) AS spread FROM least WHERE n <= {limit}) many
    ON below.id = many.id AND below.spread = many.spread
  WHERE other %s below.id %s) WHERE u < v
"""
_LARGER = _HANG % (_AROUND["larger"], ">", "")
_SMALLER = _HANG % (_AROUND["smaller"], "<", "UNION ALL SELECT id, least, id FROM least")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every endpoint of ``edges`` with the least id it is connected to: ``id, component``.

    Repeated edges, either orientation and self-loops are fine; a vertex with
    nothing but a self-loop is its own component, and rows with a missing end
    count for nothing.  The pairs are written anew in each round.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    given = (edges.where(f"`{src}` IS NOT NULL AND `{dst}` IS NOT NULL")
             .selectExpr(f"greatest(`{src}`, `{dst}`) AS v", f"least(`{src}`, `{dst}`) AS u").distinct().checkpoint())
    pairs = given.where("u < v")
    table, size, before = LoopTable(spark, "components"), _fingerprint(pairs), None
    while size != before:
        for hang in (_LARGER, _SMALLER):
            pairs = table.put(spark.sql(hang, pairs=pairs, limit=max(1, size[0] // 1000)))
        before, size = size, _fingerprint(pairs)
    return spark.sql("""
        SELECT v AS id, u AS component FROM {pairs}
        UNION ALL SELECT DISTINCT u, u FROM {pairs}
        UNION ALL SELECT u, u FROM {given} g WHERE u = v AND NOT EXISTS (SELECT 1 FROM {pairs} p WHERE g.u = p.u)
                  AND NOT EXISTS (SELECT 1 FROM {pairs} p WHERE g.u = p.v)""", pairs=pairs, given=given)


def _fingerprint(pairs: DataFrame) -> tuple:
    """Number of pairs and a checksum over them, which stay the same once only stars remain."""
    return tuple(pairs.selectExpr("count(*)", "sum(CAST(xxhash64(v, u) AS DECIMAL(38, 0)))").first())

"""Connected components of links between sets."""

from ugraph.llm.components import connected_components


def test_rounds_are_planned_by_true_size(spark):
    # A long chain takes several rounds.
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    label = connected_components(links)
    assert {tuple(r) for r in label.collect()} == {(v, 0) for v in range(201)}
    assert label._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20

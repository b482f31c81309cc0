"""Triangle analytics on uncertain graphs, built on Spark DataFrames.

An uncertain graph is an undirected edge list in which every edge exists with
some probability.  The package cleans such edge lists, profiles them, finds
their triangles and ranks the triangles most likely to exist, either by
exhaustive enumeration, by exact threshold pruning, or by an approximate
threshold ladder.  It also analyses the timing log of the jobs that searched
the graphs.

Layout:

* ``ugraph.sources``   -- readers with declared schemas, text-line parsing, sinks
* ``ugraph.functions`` -- column expressions (validity, orientation, hashing, bins)
* ``ugraph.operators`` -- DataFrame -> DataFrame operators
* ``ugraph.plans``     -- whole jobs over a folder of tables
* ``ugraph.streaming`` -- Structured Streaming ingest and live top-k
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Exact k-means on integer vectors, with the Shallot search for the nearest centroid.

Each vector remembers its nearest and second-nearest centroid, and how near the
first and how far all others are at least (Borgelt, "Even Faster Exact k-Means
Clustering", IDA 2020).  After the centroids have moved, most vectors are known
to stay where they are.  For the rest the search starts at the closer of both
remembered centroids and visits the others in order of their distance from it.
A centroid can only matter inside a ball whose radius is the distance to the
start plus the distance to the second-nearest found so far, so the ball shrinks
while the search goes on.  Bounds are floating-point with a margin; vectors that
survive them are compared in integers, so ties fall as stated.

Vectors stay in Spark and are kept between rounds.  Each round reads them once;
only the centroids' sums, at most ``clusters * dimensions`` numbers, reach the
driver.  A round depends only on the one before and its centroids, so lost
blocks are computed again from the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import batch_column
from ugraph.session import ensure_checkpoint_dir

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
#: Squared distances of components below this fit 64 bits.
MAX_COMPONENT = 1 << 27
_MARGIN = 1 + 1e-9
_STATE = "nearest int, second int, upper double, lower double"


def squared_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Finds the nearest of some centroids, given how far each moved since the vectors were last searched."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray | None):
        self.centroids = centroids
        self.moved = moved
        k = len(centroids)
        self.apart = np.sqrt([squared_distance(centroids, c[None]) for c in centroids])
        order = self.apart.copy()
        np.fill_diagonal(order, -1)
        self.neighbours = order.argsort(axis=1, kind="stable")
        self.half = self.apart[np.arange(k), self.neighbours[:, 1]] / 2 if k > 1 else np.full(1, np.inf)
        if moved is not None:
            largest = np.sort(moved)[::-1]
            self.others_moved = np.where(moved == largest[0], largest[min(1, k - 1)] if (moved == largest[0]).sum() == 1
                                         else largest[0], largest[0])

    def assign(self, x: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        """New values of the four arrays for vectors ``x``."""
        if self.moved is None:
            left = np.arange(len(x))
        else:
            upper, lower = upper + self.moved[nearest], lower - self.others_moved[nearest]
            left = np.flatnonzero(upper * _MARGIN >= np.maximum(lower, self.half[nearest]))
        if len(left):
            found = self._scan(x[left], nearest[left], second[left])
            nearest, second, upper, lower = (np.array(a) for a in (nearest, second, upper, lower))
            nearest[left], second[left], upper[left], lower[left] = found
        return nearest, second, upper, lower

    def _scan(self, x: np.ndarray, nearest: np.ndarray, second: np.ndarray):
        best, far = (squared_distance(x, self.centroids[c]) for c in (nearest, second))
        swap = (far < best) | ((far == best) & (second < nearest))
        start, other = np.where(swap, second, nearest), np.where(swap, nearest, second)
        best, far = np.minimum(best, far), np.maximum(best, far)
        radius = np.sqrt(best)
        first, next_one, seen = start.copy(), other.copy(), other
        active = np.arange(len(x))
        for rank in range(1, len(self.centroids)):
            at = self.neighbours[start[active], rank]
            inside = self.apart[start[active], at] <= (radius[active] + np.sqrt(far[active])) * _MARGIN
            active, at = active[inside], at[inside]
            if not len(active):
                break
            new = at != seen[active]
            who, at = active[new], at[new]
            d = squared_distance(x[who], self.centroids[at])
            wins = (d < best[who]) | ((d == best[who]) & (at < first[who]))
            closer = ~wins & (d < far[who])
            w = who[wins]
            far[w], next_one[w] = best[w], first[w]
            best[w], first[w] = d[wins], at[wins]
            far[who[closer]], next_one[who[closer]] = d[closer], at[closer]
        lower = np.sqrt(far) if len(self.centroids) > 1 else np.full(len(x), np.inf)
        return first, next_one, np.sqrt(best), lower


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors as one array of rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the components times 256 rounded down.

    Left out are vectors that are null, of another length than 64, with a null
    or non-finite component, or with one of 524,288 or more either way, whose
    distances would not fit 64 bits.
    """
    key = embeddings.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = pc.fill_null(pc.equal(pc.list_value_length(batch_column(batch, "embedding")), DIMENSIONS), False)
            batch = batch.filter(right)
            x = np.floor(SCALE * matrix(batch_column(batch, "embedding")).astype(np.float64))
            usable = (np.abs(x) < MAX_COMPONENT).all(axis=1)
            x = x[usable].astype(np.int32)
            vectors = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * DIMENSIONS, x.ravel())
            yield pa.RecordBatch.from_arrays([batch_column(batch, "vec_id").filter(pa.array(usable)), vectors], ["vec_id", "vector"])

    return embeddings.select("vec_id", "embedding").mapInArrow(run, f"vec_id {key}, vector array<int>")


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the least hashes: the same ones in every run and however the rows lie."""
    name = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector", name.alias("name")).orderBy("name", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(-1, DIMENSIONS)


def assign_vectors(vectors: DataFrame, search: Search) -> DataFrame:
    """Move each vector to its nearest centroid."""
    key = vectors.schema["vec_id"].dataType.simpleString()
    names = ["nearest", "second", "upper", "lower"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch_column(batch, "vector")).astype(np.int64)
            if search.moved is None:
                n, last = len(x), min(1, len(search.centroids) - 1)
                state = np.zeros(n, np.int32), np.full(n, last, np.int32), np.zeros(n), np.zeros(n)
            else:
                state = (batch_column(batch, c).to_numpy() for c in names)
            state = search.assign(x, *state)
            yield pa.RecordBatch.from_arrays(
                [batch_column(batch, "vec_id"), batch_column(batch, "vector"),
                 *(pa.array(s, t) for s, t in zip(state, (pa.int32(), pa.int32(), pa.float64(), pa.float64())))],
                ["vec_id", "vector", *names])

    return vectors.mapInArrow(run, f"vec_id {key}, vector array<int>, {_STATE}")


def cluster_sums(assigned: DataFrame, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact componentwise sums and sizes of the clusters, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, DIMENSIONS), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            nearest = batch_column(batch, "nearest").to_numpy()
            # Sums of one batch stay below 2**53, where doubles are exact.
            member = (nearest[None] == np.arange(clusters)[:, None]).astype(np.float64)
            sums += (member @ matrix(batch_column(batch, "vector"))).astype(np.int64)
            sizes += np.bincount(nearest, minlength=clusters)
        cluster, component = (a.ravel() for a in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, component, sums.ravel(), np.repeat(sizes, DIMENSIONS))],
                                         ["cluster", "component", "total", "size"])

    parts = assigned.select("nearest", "vector").mapInArrow(run, "cluster long, component long, total long, size long")
    sums, sizes = np.zeros((clusters, DIMENSIONS), object), np.zeros(clusters, object)
    for r in parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                       F.sum("size").alias("size")).collect():
        sums[r["cluster"], r["component"]], sizes[r["cluster"]] = int(r["total"]), r["size"]
    return sums, sizes


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster the usable vectors of ``embeddings`` (``vec_id``, ``embedding``) around centroids.

    Returns per vector ``vec_id``, ``cluster``, its squared ``distance`` to the
    centroid, the distances summed over the cluster (``cluster_inertia``) and
    over all (``inertia``), and ``centroid_sha256``.  Ties go to the smaller
    cluster number.  With fewer vectors than ``clusters`` each starts one;
    without any there are no rows.  Repeated rows count each; other columns are
    ignored.  See ``integer_vectors`` for the vectors that are left out.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    key = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = integer_vectors(embeddings)
    centroids, moved = first_centroids(vectors, clusters), None
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {key}, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    kept = []
    for _ in range(rounds):
        vectors = assign_vectors(vectors, Search(centroids, moved)).persist(StorageLevel.MEMORY_AND_DISK)
        sums, sizes = cluster_sums(vectors, len(centroids))
        for old in kept:
            old.unpersist()
        kept = [vectors]
        new = np.array([[int(s) // int(n) for s in total] if n else old for total, n, old in zip(sums, sizes, centroids)], np.int64)
        moved, centroids = np.sqrt(squared_distance(new, centroids)) * _MARGIN, new
    last = assign_vectors(vectors, Search(centroids, moved))
    result = with_distances(last, centroids).checkpoint()
    for old in kept:
        old.unpersist()
    inertia = {r["cluster"]: r["total"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row for each cluster.
    facts = spark.createDataFrame(
        [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def with_distances(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and the exact squared ``distance`` to its centroid."""
    key = assigned.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = batch_column(batch, "nearest")
            x = matrix(batch_column(batch, "vector")).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch_column(batch, "vec_id"), nearest, pa.array(squared_distance(x, centroids[nearest.to_numpy()]))],
                ["vec_id", "cluster", "distance"])

    return assigned.select("vec_id", "nearest", "vector").mapInArrow(run, f"vec_id {key}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

"""Cluster vectors around centroids, with integer arithmetic throughout.

Components become whole numbers, so that distances, sums and ties don't depend on the order in which
tasks add them up. Each round builds a vantage-point tree over the centroids and sends it to the tasks,
where every vector visits the tree's nodes nearest first and leaves out those that can't hold a centroid
as near as the best one so far.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import stored

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
# Centroids that a node without branches holds at most.
LEAF_SIZE = 2
# Entries of the table of open nodes, which bounds the vectors searched at once.
_SEARCH_CELLS = 1 << 20
# Share by which square roots may be off; far more than doubles ever are.
_SLACK = 1e-9


def whole_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``(vec_id, whole)``: the vectors with exactly ``width`` finite components, each as floor(scale * x).

    Components are held within a range in which the squared distance of two vectors always fits a long;
    for 64 components that is 2**27 either way.
    """
    limit = math.isqrt((1 << 60) // width)
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(limit))), F.lit(-float(limit)))))
    kept = vectors.where(F.coalesce((F.size(x) == width) & finite, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long"), whole.cast("array<long>").alias("whole"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hash of seed and id, in the hashes' order; fewer if there are fewer."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = whole.select("whole", drawn.alias("_drawn")).orderBy("_drawn", "whole").limit(clusters).collect()
    return np.array([row["whole"] for row in rows], dtype=np.int64)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


@dataclass
class Node:
    """Centroids to compare with, and the branches below the first of them.

    A branch is the number of a node and the least and largest distance of its centroids from the first one.
    """

    members: list[int]
    branches: list[tuple[int, float, float]] = field(default_factory=list)


def build_tree(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree; the first node is its root."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        number = len(nodes)
        nodes.append(Node(members.tolist()))
        if len(members) > LEAF_SIZE:
            rest = members[1:]
            away = np.sqrt(_squared(centroids[rest], centroids[members[0]]))
            order = np.argsort(away, kind="stable")
            halves = [half for half in np.array_split(order, 2) if len(half)]
            nodes[number] = Node([int(members[0])], [(add(rest[h]), away[h].min(), away[h].max()) for h in halves])
        return number

    if len(centroids):
        add(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance; of equally near ones the first.

    All vectors search at once: ``bound`` holds, for every vector, how near the centroids of each node
    that it still has to visit can be.
    """
    bound = np.full((len(vectors), len(nodes)), np.inf)
    bound[:, 0] = 0
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), dtype=np.int64)
    searching = np.arange(len(vectors))
    while True:
        places = bound[searching].argmin(axis=1)
        # A node at just the best distance is visited too: it may hold an equally near, earlier centroid.
        hopeful = bound[searching, places] <= np.sqrt(best[searching]) * (1 + _SLACK)
        searching, places = searching[hopeful], places[hopeful]
        if not len(searching):
            return cluster, best
        for place in np.unique(places):
            rows = searching[places == place]
            for member in nodes[place].members:
                squared = _squared(vectors[rows], centroids[member])
                better = (squared < best[rows]) | ((squared == best[rows]) & (member < cluster[rows]))
                best[rows[better]], cluster[rows[better]] = squared[better], member
            for branch, least, largest in nodes[place].branches:
                away = np.sqrt(squared)
                bound[rows, branch] = np.maximum(least - away, away - largest) - _SLACK * (away + largest)
            bound[rows, place] = np.inf


def _searched(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, nodes: list[Node]) -> Iterator[tuple]:
    """``(ids, vectors, clusters, distances)`` of runs of rows."""
    step = max(1, _SEARCH_CELLS // len(nodes))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            rows = batch.slice(start, step)
            vectors = rows.column("whole").flatten().to_numpy().reshape(rows.num_rows, -1)
            yield rows.column("vec_id"), vectors, *nearest(vectors, centroids, nodes)


def moved_centroids(spark: SparkSession, whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    shared = spark.sparkContext.broadcast((centroids, build_tree(centroids)))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, nodes = shared.value
        sums, counts = np.zeros_like(points), np.zeros(len(points), dtype=np.int64)
        for _, vectors, clusters, _ in _searched(batches, points, nodes):
            np.add.at(sums, clusters, vectors)
            counts += np.bincount(clusters, minlength=len(points))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array(counts[used], pa.int64()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    # One row per task and cluster comes in, one number per cluster and component goes to the driver.
    parts = whole.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    spread = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = spread.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1,
                    width: int = WIDTH, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for the usable rows of ``vectors (vec_id, embedding)``, and the centroids.

    ``distance`` is the squared distance to the cluster's centroid, in units of ``1 / scale``.
    Vectors of another length and those with a null or non-finite component are left out (see
    :func:`whole_vectors`). Repeated rows count each time. With fewer vectors than ``clusters`` there are
    as many clusters as vectors; an empty table gives no rows. Other columns are ignored.
    """
    whole = stored(spark, whole_vectors(vectors, width, scale), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], schema), centroids.reshape(0, width)
    for _ in range(rounds):
        centroids = moved_centroids(spark, whole, centroids)
    shared = spark.sparkContext.broadcast((centroids, build_tree(centroids)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distances in _searched(batches, *shared.value):
            columns = [ids, pa.array(found, pa.int32()), pa.array(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return stored(spark, whole.mapInArrow(assign, schema), "clustered-vectors"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with the inertia and a digest of the centroids.

    An inertia too large for a long is null.
    """
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    # One row per cluster.
    sums = {row["cluster"]: int(row["sum"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}

    def as_long(value: int | None) -> int | None:
        return value if value is not None and value < 1 << 63 else None

    rows = [
        (number, as_long(sums.get(number)), as_long(sum(sums.values())), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

"""Near-duplicate vectors by search in pruned neighbour graphs.

A vector lives in the shard of its nearest centroid, and is searched for there and in
every other shard whose border is so near that vectors in range may live behind it.
However many shards a dense group is cut into, its links are found across them.  In
each shard a flat graph of those who live there is built: a vector's nearest neighbours
and some random vectors are its candidates, and robust pruning keeps those that no kept
one is much closer to.  Adjacency lists are united with their reverse.  A search starts at
the medoids, walks greedily towards the vector, and then expands every vector in
range until no new one turns up.  Found pairs are verified by their cosine in
double precision.  Where each of two vectors is searched for in the shard of the other,
each search counts for its own vector; where only one is, it counts for both.

Equal vectors are searched for once.  Shards above a size are cut into parts, as are the
vectors searched for in them, so no task holds a whole large shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.graph import components
from podium.llm.storage import stored

#: Centroids are fitted to at most this many vectors, those with the least hash of their id.
SAMPLE_ROWS = 20_000
CENTROIDS = 256
LEAST_CENTROIDS = 3
PART_ROWS = 2_000
#: How far behind a border vectors in range are looked for, in standard deviations of their
#: distance along one direction.  A vector right at the border misses 2% of them.
REACH = 2.0
_CANDIDATES, _RANDOM, _DEGREE, _SLACK, _BEAM, _MEDOIDS = 40, 8, 20, 1.2, 24, 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares neither overflow nor vanish
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _centroids(vectors: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    centroids = vectors[:: max(1, len(vectors) // n)][:n].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        for i in np.unique(nearest):
            total = vectors[nearest == i].sum(axis=0)
            if total.any():
                centroids[i] = total / np.linalg.norm(total)
    return centroids


class Graph:
    """A flat graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.vectors = vectors
        near = min(_CANDIDATES, n - 1)
        random = np.random.default_rng(n).integers(0, n, (n, _RANDOM))
        neighbours = []
        for low in range(0, n, 256):
            rows = np.arange(low, min(n, low + 256))
            likeness = vectors[rows] @ vectors.T
            likeness[np.arange(len(rows)), rows] = -2
            nearest = np.argpartition(-likeness, near - 1, axis=1)[:, :near] if near else np.zeros((len(rows), 0), int)
            ids = np.concatenate([nearest, random[rows]], axis=1)
            gap = 1 - np.take_along_axis(likeness, ids, axis=1)
            order = np.argsort(gap, axis=1)
            ids, gap = np.take_along_axis(ids, order, axis=1), np.take_along_axis(gap, order, axis=1)
            alive = ids != rows[:, None]
            for _ in range(_DEGREE):
                live = np.flatnonzero(alive.any(axis=1))
                if not len(live):
                    break
                chosen = ids[live, alive[live].argmax(axis=1)]
                neighbours.append(np.column_stack([rows[live], chosen]))
                between = 1 - np.einsum("ijk,ik->ij", vectors[ids[live]], vectors[chosen])
                alive[live] &= (_SLACK * between > gap[live]) & (ids[live] != chosen[:, None])
        pairs = np.concatenate(neighbours) if neighbours else np.zeros((0, 2), int)
        pairs = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
        self.lists = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, n)))
        self.medoids = np.unique((_centroids(vectors, min(_MEDOIDS, n), 2) @ vectors.T).argmax(axis=1))

    def search(self, vector: np.ndarray, least: float) -> np.ndarray:
        """Indices of vectors with a cosine of ``least`` or more."""
        seen = np.zeros(len(self.vectors), bool)
        ids, new = np.zeros(0, int), self.medoids
        likeness, open_ = np.zeros(0), np.zeros(0, bool)
        within = []
        while True:
            seen[new] = True
            found = self.vectors[new] @ vector
            within.append(new[found >= least])
            ids, likeness = np.append(ids, new), np.append(likeness, found)
            open_ = np.append(open_, np.ones(len(new), bool))
            # only the best stay on the walk, and all that are in range
            if len(ids) > _BEAM:
                bar = min(least, -np.partition(-likeness, _BEAM)[_BEAM])
                keep = likeness >= bar
                ids, likeness, open_ = ids[keep], likeness[keep], open_[keep]
            left = np.flatnonzero(open_)
            if not len(left):
                return np.concatenate(within)
            inside = left[likeness[left] >= least]
            go = inside if len(inside) else left[np.argsort(-likeness[left])[:4]]
            open_[go] = False
            new = np.unique(np.concatenate([self.lists[i] for i in ids[go]]))
            new = new[~seen[new]]


def _local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _search_parts(least: float):
    def search_parts(table: pa.Table) -> pa.Table:
        # in order of id, so that the smallest node is the smallest id
        ids, node = np.unique(table["vec"].to_numpy(), return_inverse=True)
        copies, home, lives = (table[name].to_numpy() for name in ("copies", "home", "lives"))
        vectors, homes = _unit(_matrix(table["embedding"])), table["homes"].combine_chunks()
        dealt = np.zeros((len(node), CENTROIDS), bool)
        dealt[np.repeat(np.arange(len(node)), homes.value_lengths().to_numpy()), homes.flatten().to_numpy()] = True
        base, asked = np.flatnonzero(lives), np.flatnonzero(~lives)
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        if len(base):
            graph = Graph(vectors[base])
            for i in asked:
                found = base[graph.search(vectors[i], least)]
                found = found[node[found] != node[i]]
                a.append(np.full(len(found), i))
                b.append(found)
        a, b = np.concatenate(a), np.concatenate(b)
        alone = ~dealt[b, home[a]]
        links = np.bincount(node[a], copies[b], len(ids)) + np.bincount(node[b[alone]], copies[a[alone]], len(ids))
        a, b = node[a], node[b]
        root = _local_components(len(ids), a, b)
        linked = np.union1d(a, b)
        return pa.table({"vec": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

    return search_parts


def _margin(vectors: np.ndarray, centroids: np.ndarray, least: float) -> float:
    """How far behind a border between shards vectors in range of one before it are looked for."""
    apart = vectors - centroids[(vectors @ centroids.T).argmax(axis=1)]
    spread = apart.T @ apart
    # the number of directions that vectors differ in: the fewer, the more of a distance falls on one
    directions = np.trace(spread) ** 2 / max(np.square(spread).sum(), 1e-300)
    return np.sqrt(2 - 2 * least) * min(1.0, REACH / np.sqrt(max(1.0, directions)))


def _deal(broadcast):
    def deal(batches):
        centroids, margin = broadcast.value
        between = np.sqrt(np.maximum(1e-12, 2 - 2 * centroids @ centroids.T))
        for batch in batches:
            if batch.num_rows:
                likeness = _unit(_matrix(batch.column(1))) @ centroids.T
                home = likeness.argmax(axis=1)
                near = (likeness.max(axis=1, keepdims=True) - likeness) / between[home] <= margin
                homes = pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(home, pa.int32()), homes], ["vec", "home", "homes"])

    return deal


def vector_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Takes vec_id, embedding and label.  Returns one row for each row with vec_id,
    n_links (other vectors linked with it), component_id (the smallest vec_id
    that links reach) and kept (whether the row is that one).  Vectors without
    id or label, that are null, empty or zero, or hold a null or a number that is not
    finite, are linked with nothing; so are vectors of different length.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.withColumn("sound", F.coalesce(sound, F.lit(False)))
    usable = vectors.where("sound")
    distinct = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")).withColumn("length", F.size("embedding"))
    )

    rows = []
    for length, n in sorted(map(tuple, distinct.groupBy("length").count().collect())):
        of_length = distinct.where(F.col("length") == length)
        sample = of_length.orderBy(F.xxhash64("vec")).limit(SAMPLE_ROWS).select("embedding").toArrow()
        sample = _unit(_matrix(sample["embedding"]))
        centroids = _centroids(sample, int(min(CENTROIDS, max(LEAST_CENTROIDS, n // PART_ROWS))))
        shards = spark.sparkContext.broadcast((centroids, _margin(sample, centroids, least)))
        dealt = of_length.select("vec", "embedding").mapInArrow(_deal(shards), "vec long, home int, homes array<int>")
        rows.append(dealt)
    alone = vectors.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not rows:
        return alone.withColumn("kept", F.lit(True))
    homes = rows[0]
    for more in rows[1:]:
        homes = homes.unionByName(more)

    placed = stored(distinct.join(homes, "vec").withColumn("shard", F.explode("homes")).withColumn("lives", F.expr("shard = home")))
    shard = ["label", "length", "shard"]
    in_parts = lambda n: F.ceil(n / PART_ROWS).cast("int")
    parts = placed.groupBy(shard).agg(in_parts(F.count_if("lives")).alias("parts"), in_parts(F.count("*")).alias("asked_parts"))
    placed = placed.join(parts.where("parts > 0"), shard)
    part = lambda n: F.pmod(F.xxhash64("vec"), n).cast("int")
    every_part = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    living = placed.where("lives").withColumn("part", part("parts")).withColumn("asked_part", every_part("asked_parts"))
    asked = placed.withColumn("lives", F.lit(False)).withColumn("asked_part", part("asked_parts")).withColumn("part", every_part("parts"))
    searches = living.unionByName(asked).groupBy(*shard, "part", "asked_part")
    found = stored(searches.applyInArrow(_search_parts(least), "vec long, links long, root long"))

    groups = components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    result = distinct.join(links, "vec", "left").join(groups, F.col("vec") == F.col("node"), "left")
    result = result.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id")
    )
    every = usable.select("vec_id", "label", "embedding").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return every.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of one label, by a cosine of 0.93 or more."""
    return vector_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))

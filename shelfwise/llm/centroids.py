"""Cluster vectors around moving centroids, scanning only vectors whose nearest centroid may have changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

#: Components become integers of this many steps to the unit, so that every distance and mean is exact.
STEPS = 1024
#: Largest component in steps; squared distances of 64 components of this size still fit 64 bits.
LARGEST = 1 << 27
#: Share by which each change of a bound is widened, far above what doubles lose.
_SLACK = 1e-12


def loosening(centroids: np.ndarray, moved: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    The vectors of cluster i lie in a sphere of ``radius[i]`` around its centroid. Consider the plane through that centroid
    and the path of a centroid j. Seen from the middle of the path, a vector at angle a to the direction of travel gains at
    most path x cos(a), and no vector of the sphere has a smaller angle than the tangent to the sphere. Only a sphere that
    the path points through gains the full drift, and one behind it gains nothing.
    """
    path = moved - centroids
    drift = np.linalg.norm(path, axis=1)
    out = np.zeros(len(centroids))
    for i, centre in enumerate(centroids):
        for j in np.flatnonzero(drift):
            if j != i:
                seen = centre - (centroids[j] + moved[j]) / 2
                away = np.linalg.norm(seen)
                share = 1.0
                if away > radius[i]:
                    angle = np.arccos(np.clip(seen @ path[j] / (away * drift[j]), -1, 1)) - np.arcsin(radius[i] / away)
                    share = np.cos(np.clip(angle - 1e-7, 0, np.pi / 2))
                out[i] = max(out[i], drift[j] * share)
    return out


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return np.stack([np.square(vectors - c).sum(1) for c in centroids], 1)


def _assign(centroids: np.ndarray, moves: np.ndarray | None = None, looser: np.ndarray | None = None):
    """Task that gives each vector its nearest centroid (the first of equals), and bounds of its distances.

    ``upper`` is never below the distance to its own centroid, ``lower`` never above that to any other one. Without
    ``moves`` every vector is scanned; with them, only those whose shifted bounds no longer keep the two apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, centroids.shape[1]), np.int64)
            if moves is None:
                cluster, upper, lower = np.zeros(n, np.int32), np.zeros(n), np.zeros(n)
                unsure = np.arange(n)
            else:
                cluster, upper, lower = (batch[c].to_numpy().copy() for c in ("cluster", "upper", "lower"))
                upper = (upper + moves[cluster]) * (1 + _SLACK)
                lower = lower - looser[cluster] - _SLACK * (lower + looser[cluster])
                unsure = np.flatnonzero(upper >= lower)
                upper[unsure] = np.sqrt(np.square(vectors[unsure] - centroids[cluster[unsure]]).sum(1)) * (1 + _SLACK)
                unsure = unsure[upper[unsure] >= lower[unsure]]
            if len(unsure):
                far = _distances(vectors[unsure], centroids)
                cluster[unsure] = far.argmin(1)
                upper[unsure] = np.sqrt(far.min(1)) * (1 + _SLACK)
                far = far.astype(float)
                far[np.arange(len(far)), cluster[unsure]] = np.inf
                lower[unsure] = np.minimum(np.sqrt(far.min(1)), 1e12) * (1 - _SLACK)
            kept = [batch[c] for c in batch.schema.names if c not in ("cluster", "upper", "lower")]
            names = [c for c in batch.schema.names if c not in ("cluster", "upper", "lower")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(cluster), pa.array(upper), pa.array(lower)], [*names, "cluster", "upper", "lower"])

    return run


def _partial_sums(clusters: int):
    """Task that adds up the vectors of each cluster in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) if len(batch) else None
            own = [np.flatnonzero(cluster == i) for i in range(clusters)]
            own = [(i, rows) for i, rows in enumerate(own) if len(rows)]
            upper = batch["upper"].to_numpy()
            columns = [i for i, _ in own], [len(r) for _, r in own], [upper[r].max() for _, r in own], [vectors[r].sum(0) for _, r in own]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.int64())), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["cluster", "n", "radius", "part"])

    return run


def in_steps(embedding: Column) -> Column:
    """Each component as a whole number of steps, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * STEPS).cast("long"))


def usable(embedding: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers that exact distances can hold."""
    return F.coalesce((F.size(embedding) == size) & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double") * STEPS) < LARGEST)), F.lit(False))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, embedding) and return their rows with the final centroids.

    Vectors of another size, or with null, non-finite or far too large components, are left out. The first centroids are
    the vectors with the smallest SHA-256 of ``seed:vec_id``, fewer if there are fewer vectors; rows that repeat an id all
    count. Each round assigns every vector to its nearest centroid (of equals the first) and moves each centroid to
    the mean of its vectors, rounded down; a centroid without vectors stays. After the last round vectors are assigned once more.

    Rows carry vec_id, vector (in steps), cluster and distance (squared). Only centroids and one radius for each
    cluster reach the driver. Rounds keep their bounds beside the vectors, cached on disk: a lost executor's part is made again
    from the written vectors without any shuffle.
    """
    spark = vectors.sparkSession
    points = stored(vectors.where(usable(F.col("embedding"), size)).select("vec_id", in_steps(F.col("embedding")).alias("vector")), "vectors")
    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = [r.vector for r in points.orderBy(seeded, "vector").select("vector").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], f"{_schema(points)}, distance long").drop("upper", "lower"), []
    centroids = np.array(first, np.int64)
    state = points.mapInArrow(_assign(centroids), _schema(points)).persist(StorageLevel.DISK_ONLY)
    before = None
    for _ in range(rounds):
        parts = state.mapInArrow(_partial_sums(clusters), "cluster int, n long, radius double, part array<long>")
        parts = parts.select("cluster", "n", "radius", F.posexplode("part").alias("i", "part"))
        parts = parts.groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), F.sum(F.col("part").cast("decimal(38,0)")).alias("sum"))
        found = parts.collect()
        if before:
            before.unpersist()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for r in found:
            moved[r.cluster, r.i] = int(r.sum) // r.n
            radius[r.cluster] = r.radius
        if (moved == centroids).all():
            break
        moves = np.linalg.norm(moved - centroids, axis=1)
        following = state.mapInArrow(_assign(moved, moves, loosening(centroids, moved, radius)), _schema(points)).persist(StorageLevel.DISK_ONLY)
        before, state, centroids = state, following, moved
    of_cluster = F.array(*(F.array(*(F.lit(int(x)) for x in c)) for c in centroids))[F.col("cluster")]
    apart = F.zip_with("vector", of_cluster, lambda a, b: (a - b) * (a - b))
    rows = state.select("vec_id", "vector", "cluster", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"))
    rows = stored(rows, "clusters")
    for cached in filter(None, (before, state)):
        cached.unpersist()
    return rows, centroids.tolist()


def _schema(points: DataFrame) -> str:
    return f"vec_id {points.schema['vec_id'].dataType.simpleString()}, vector array<long>, cluster int, upper double, lower double"


def cluster_summary(vectors: DataFrame) -> DataFrame:
    """Every clustered vector with the sums of squared distances of its cluster and of all, and a digest of its centroid."""
    rows, centroids = cluster_vectors(vectors)
    digests = [(i, F.sha2(F.lit(",".join(map(str, c))), 256)) for i, c in enumerate(centroids)]
    digest = F.coalesce(*(F.when(F.col("cluster") == i, d) for i, d in digests), F.lit(None).cast("string"))
    sums = {r.cluster: int(r.inertia) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    own = F.coalesce(*(F.when(F.col("cluster") == i, F.lit(s).cast("long")) for i, s in sums.items()), F.lit(None).cast("long"))
    return rows.select(
        "vec_id", "cluster", "distance", own.alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"), digest.alias("centroid_sha256")
    )

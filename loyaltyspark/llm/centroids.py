"""k-means clustering of vectors, exact, by heap-ordered bounds.

Vectors lie on an integer grid, so distances, sums and centroids are exact
integers and ties are real ties. For each vector, the gap between its distances
to the two nearest centroids says how far centroids may move before its nearest
one can change. Every cluster keeps its vectors in a heap ordered by that gap,
offset by the drift the cluster had accumulated when the gap was measured. In a
round only vectors at the top of a heap whose gap is used up are popped and
compared with all centroids again; a heap with an unused top isn't opened.

Vectors are kept in blocks of some thousands. Each block has heaps of its own,
so a cluster that holds a third of all vectors is spread like the others. Each
round reads the blocks of the round before from the shared work folder and
writes them with the new heaps, and what its moved vectors change in the sums.
Only centroids and these sums, bounded by clusters x components, reach the
driver.

Left out are vectors that are null, have another number of components, hold a
null or non-finite one, or one of 2^19 or more in size, whose distances might
not fit a long. Repeated rows are separate vectors. Vectors without a
``vec_id`` take part, but start a cluster only if there are too few others.
Fewer vectors than clusters give fewer clusters, an empty table no rows. A sum
of distances that exceeds a long is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltyspark.llm.staging import stage

LARGEST = 1 << 27
#: Gaps are floating-point differences of distances below 2^31; their rounding errors stay below this.
SLACK = 1e-5
BLOCKS = "vec_ids array<bigint>, points binary, sizes binary, gaps binary, members binary, changes array<struct<cluster: int, n: bigint, sums: array<bigint>>>"
CHANGES = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))


def grid_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point): the usable vectors with each component x as floor(scale * x)."""
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    )
    return whole.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose ids hash lowest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    return np.array([row["point"] for row in chosen], dtype=np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    # Products of small numbers are exact in floating point, where they are much faster.
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) ** 2 * points.shape[1] < 1 << 50
    a, b = (x.astype(np.float64 if small else np.int64) for x in (points, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def pack_blocks(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int32)
                yield _block(batch.column("vec_id").to_pylist(), points.tobytes(), b"", b"", b"", [])

    return pack


def _block(vec_ids: list, points: bytes, sizes: bytes, gaps: bytes, members: bytes, changes: list) -> pa.RecordBatch:
    types = {"vec_ids": pa.list_(pa.int64()), "points": pa.binary(), "sizes": pa.binary(), "gaps": pa.binary(), "members": pa.binary(), "changes": CHANGES}
    values = (vec_ids, points, sizes, gaps, members, changes)
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.values(), strict=True)], list(types))


class Heaps:
    """The vectors of one block, by cluster, each heap with its smallest offset gap on top."""

    def __init__(self, row: dict, n_points: int, k: int):
        sizes = np.frombuffer(row["sizes"], dtype=np.int32)
        self.gaps, self.members = np.frombuffer(row["gaps"], dtype=np.float64), np.frombuffer(row["members"], dtype=np.int32)
        self.ends = np.concatenate([[0], np.cumsum(sizes)]) if len(sizes) else np.zeros(k + 1, dtype=np.int64)
        self.opened: dict[int, list[tuple[float, int]]] = {}
        self.new = not len(sizes)
        self.n_points = n_points

    def heap(self, cluster: int) -> list[tuple[float, int]]:
        if cluster not in self.opened:
            part = slice(self.ends[cluster], self.ends[cluster + 1])
            self.opened[cluster] = list(zip(self.gaps[part].tolist(), self.members[part].tolist(), strict=True))
        return self.opened[cluster]

    def pop_expired(self, drift: np.ndarray) -> tuple[list[int], list[int]]:
        """Take out all vectors whose gap the drift has used up, with the clusters they were in."""
        if self.new:
            return list(range(self.n_points)), [-1] * self.n_points
        found, clusters = [], []
        for cluster in range(len(drift)):
            limit, start = drift[cluster] + SLACK, self.ends[cluster]
            if start < self.ends[cluster + 1] and self.gaps[start] <= limit:
                heap = self.heap(cluster)
                while heap and heap[0][0] <= limit:
                    found.append(heappop(heap)[1])
                    clusters.append(cluster)
        return found, clusters

    def push(self, cluster: int, gap: float, member: int) -> None:
        heappush(self.heap(cluster), (gap, member))

    def nearest(self) -> np.ndarray:
        """The cluster of each vector."""
        out = np.empty(self.n_points, dtype=np.int32)
        for cluster in range(len(self.ends) - 1):
            if cluster in self.opened:
                out[[member for _, member in self.opened[cluster]]] = cluster
            else:
                out[self.members[self.ends[cluster] : self.ends[cluster + 1]]] = cluster
        return out

    def packed(self) -> tuple[bytes, bytes, bytes]:
        sizes, gaps, members = [], [], []
        for cluster in range(len(self.ends) - 1):
            if cluster in self.opened:
                heap = self.opened[cluster]
                gaps.append(np.array([gap for gap, _ in heap], dtype=np.float64))
                members.append(np.array([member for _, member in heap], dtype=np.int32))
            else:
                part = slice(self.ends[cluster], self.ends[cluster + 1])
                gaps.append(self.gaps[part])
                members.append(self.members[part])
            sizes.append(len(gaps[-1]))
        return np.array(sizes, dtype=np.int32).tobytes(), np.concatenate(gaps).tobytes(), np.concatenate(members).tobytes()


def _reassign(row: dict, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, Heaps, list[dict]]:
    """Bring one block up to date; also says how each cluster's count and sums change."""
    k, dimensions = centroids.shape
    points = np.frombuffer(row["points"], dtype=np.int32).reshape(-1, dimensions)
    heaps = Heaps(row, len(points), k)
    expired, before = heaps.pop_expired(drift)
    if not expired:
        return points, heaps, []
    scanned = points[expired]
    distances = squared_distances(scanned, centroids)
    after = distances.argmin(axis=1)
    roots = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]) if k > 1 else np.tile([0.0, np.inf], (len(expired), 1))
    gaps = roots[:, 1] - roots[:, 0] + drift[after]
    for cluster, gap, member in zip(after.tolist(), gaps.tolist(), expired, strict=True):
        heaps.push(cluster, gap, member)
    before = np.array(before)
    moved = before != after
    sums, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
    left = moved & (before >= 0)
    np.add.at(sums, after[moved], scanned[moved])
    np.subtract.at(sums, before[left], scanned[left])
    counts += np.bincount(after[moved], minlength=k) - np.bincount(before[left], minlength=k)
    touched = np.union1d(after[moved], before[left]).tolist()
    return points, heaps, [{"cluster": j, "n": int(counts[j]), "sums": sums[j].tolist()} for j in touched]


def assign_round(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks with every vector in the heap of its nearest centroid."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in ("vec_ids", "points", "sizes", "gaps", "members")}
                _, heaps, changes = _reassign(row, centroids, drift)
                yield _block(row["vec_ids"], row["points"], *heaps.packed(), changes)

    return assign


def list_members(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(vec_id, cluster, distance) of every vector for the final centroids."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in ("vec_ids", "points", "sizes", "gaps", "members")}
                points, heaps, _ = _reassign(row, centroids, drift)
                nearest = heaps.nearest()
                away = points - centroids[nearest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["vec_ids"], pa.int64()), pa.array(nearest), pa.array((away * away).sum(axis=1))], ["vec_id", "cluster", "distance"]
                )

    return members


def _total_changes(blocks: DataFrame) -> list:
    """Changes of each cluster's count (component -1) and sums: at most clusters x (components + 1) rows."""
    changes = blocks.select(F.explode("changes").alias("c")).select("c.cluster", F.posexplode(F.concat(F.array("c.n"), "c.sums")).alias("component", "change"))
    return changes.groupBy("cluster", "component").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect()


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster vectors around ``k`` centroids, moved to their vectors' mean ``rounds`` times.

    One row per usable vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over
    all), and centroid_sha256, the hash of the cluster's final centroid.
    """
    spark = vectors.sparkSession
    points = grid_points(vectors, dimensions, scale)
    centroids = first_centroids(points, k, seed)
    schema = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    totals = [[0] * (dimensions + 1) for _ in centroids]
    drift = np.zeros(len(centroids))
    blocks = stage(points.mapInArrow(pack_blocks(dimensions), BLOCKS), "vector-blocks")
    for _ in range(rounds):
        blocks = stage(blocks.mapInArrow(assign_round(centroids, drift), BLOCKS), "vector-clusters")
        for row in _total_changes(blocks):
            totals[row["cluster"]][row["component"]] += int(row["change"])
        moved = np.array([[x // n for x in sums] if n else old for (n, *sums), old in zip(totals, centroids.tolist(), strict=True)], dtype=np.int64)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, j).max(initial=0) for j in range(len(steps))])
        centroids, drift = moved, drift + steps + others
    members = stage(blocks.mapInArrow(list_members(centroids, drift), schema), "vector-members")
    spread = {row["cluster"]: int(row["d"]) for row in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}

    def fits(total: int) -> int | None:
        return total if total < 1 << 63 else None

    facts = [
        (j, fits(total), fits(sum(spread.values())), hashlib.sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest())
        for j, total in spread.items()
    ]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

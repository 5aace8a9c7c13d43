"""Exact clustering of whole-number vectors around moving centroids.

Every vector keeps a lower bound on its distance to all centroids but its own. When centroids move, that bound must be loosened
by no more than a centroid can have come nearer. The vectors of a cluster lie in a sphere around its old centroid, and in the plane
through that centroid and the other one's old and new place, the angle between the move and the sphere limits the gain (see
``closest_gain``). Most vectors then keep their centroid without a look at the others; the ambiguous ones are scanned in whole numbers.
The result is that of a full search in every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Largest component, either sign, up to which squared distances in a few hundred dimensions fit a long.
LARGEST = 2**27

#: Vectors compared at once.
ROWS = 8_192

STATE = "vec_id long, v array<long>, cluster int, distance long, others double"


def whole_numbers(values: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; computed in double precision."""
    return F.transform(values, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
            vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds: (vec_id, cluster, distance) and the centroids.

    ``distance`` is the squared one. Centroids start at the vectors whose SHA-256 of ``seed:vec_id`` is smallest; each round replaces a
    centroid by the mean of its vectors, rounded down, and leaves one without vectors where it is. Ties go to the smaller number.
    Only vectors of ``size`` components take part, none of them null, non-finite or beyond ``LARGEST`` once scaled. Repeated rows count
    each time, and a null id is clustered like any other. With fewer vectors than ``k``, each starts a centroid; without any, both
    results are empty. Other columns are ignored. Every pass is stored; only ``k`` centroids and their sums reach the driver.
    """
    raw = F.col(embedding)
    kept = (vectors.filter((F.size(raw) == size) & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(raw, scale).alias("v")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(draw, "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, size)
    start = kept.select("vec_id", "v", F.lit(None).cast("int").alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("others"))
    if not len(centroids):
        return start.select("vec_id", "cluster", "distance"), centroids

    state = materialize(start.mapInArrow(_assign(centroids, np.full(len(centroids), np.inf)), STATE), "zstd")
    for _ in range(rounds):
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"),
                                            F.array(*(F.sum(F.col("v")[i]) for i in range(size))).alias("sums")).collect()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for r in sums:
            moved[r["cluster"]] = [total // r["n"] for total in r["sums"]]
            radius[r["cluster"]] = r["far"] ** 0.5
        state = materialize(state.mapInArrow(_assign(moved, loosening(centroids, moved, radius)), STATE), "zstd")
        centroids = moved
    return state.select("vec_id", "cluster", "distance"), centroids


def closest_gain(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a point within ``radius`` of ``centre`` is nearer to ``new`` than to ``old``.

    Let m be the middle of the move, d its length, and a the angle at m between the move and a point x. The difference of x's squared
    distances is 2 d |x - m| cos a, and the sum of its distances is at least 2 |x - m|, so the gain is at most d cos a. The sphere
    seen from m hides the angles up to asin(radius / |centre - m|) around its centre's, which leaves the smallest a.
    """
    move = new - old
    length = float(np.sqrt((move * move).sum()))
    if not length:
        return 0.0
    away = centre - (old + new) / 2
    reach = float(np.sqrt((away * away).sum()))
    if reach <= radius:
        return length
    angle = np.arccos(np.clip((away * move).sum() / (reach * length), -1, 1)) - np.arcsin(radius / reach)
    return length * max(0.0, float(np.cos(max(0.0, angle))))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid can have come nearer to one of its vectors."""
    a, b = old.astype(np.float64), new.astype(np.float64)
    return np.array([max((closest_gain(a[i], radius[i], a[j], b[j]) for j in range(len(a)) if j != i), default=0.0) for i in range(len(a))])


def _squared(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    apart = v - to
    return np.einsum("ij,ij->i", apart, apart)


def assign(v: np.ndarray, cluster: np.ndarray, others: np.ndarray, centroids: np.ndarray,
           looser: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, squared distance to it, and a lower bound on the distance to all others."""
    others = others - looser[cluster]
    distance = _squared(v, centroids[cluster])
    # Room for rounding: a vector stays only when its own centroid is nearer beyond doubt.
    unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + 1e-9) + 1e-6 < others))
    if len(unsure):
        every = np.stack([_squared(v[unsure], c) for c in centroids], axis=1)
        nearest, rows = every.argmin(axis=1), np.arange(len(unsure))
        cluster[unsure], distance[unsure] = nearest, every[rows, nearest]
        every[rows, nearest] = np.iinfo(np.int64).max
        others[unsure] = np.sqrt(every.min(axis=1))
    return cluster, distance, others


def _assign(centroids: np.ndarray, looser: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                v = part["v"].flatten().to_numpy().reshape(len(part), -1)
                found = assign(v, part["cluster"].fill_null(0).to_numpy().astype(np.int64), part["others"].to_numpy(), centroids, looser)
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["v"], pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])],
                                                 names=["vec_id", "v", "cluster", "distance", "others"])

    return run

"""Exact nearest neighbours by cosine, through a blocked int8 matrix product.

Queries are dealt into groups and all vectors into parts, and every group meets every part in one task. There a tile of queries is
multiplied with a tile of candidates in 8-bit precision. The rounding error of such a product has a known bound, so a pair whose
upper bound is below the query's k-th best score cannot be a neighbour. The pairs that survive are computed again in double
precision, and each query keeps its best k across tiles. The result is that of a full search.

Groups are as large as a task can hold, so that few copies of the vectors are made, and no vectors pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

#: Vectors in a tile.
TILE = 2_048

#: Numbers in the queries of a group, 32 MB in double precision.
GROUP_VALUES = 1 << 22

#: Pairs whose exact scores are computed at once.
PAIRS = 1 << 16

FOUND = "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank (from 1), vec_id, score (cosine).

    Ties go to the smaller id; a query with fewer candidates gets them all. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; only vectors of equal length are compared. A row repeated
    in full counts once, and rows with the query's own id are not its neighbours. Other columns are ignored.
    """
    values = F.col("v")
    # Single-precision vectors stay so in storage; tasks compute with doubles.
    kind = "array<float>" if vectors.schema[embedding].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    usable = materialize(
        vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast(kind).alias("v"), is_query.alias("asks"))
        .filter(F.col("id").isNotNull() & values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                & F.exists(values, lambda x: x != 0))
        .withColumn("n", F.size("v")).dropDuplicates(["id", "v"]))
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks"), F.max("n").alias("n")).first()
    groups = max(1, -(-counts["asks"] * (counts["n"] or 0) // GROUP_VALUES))
    # With so many parts, all copies of the queries are no more than the vectors.
    parts = max(1, min(-(-counts["all"] // (4 * TILE)), counts["all"] // max(1, counts["asks"])))

    def dealt(rows: DataFrame, seeks: bool) -> DataFrame:
        """Queries go to one group and all parts, candidates to one part and all groups."""
        own, other = (("group", groups), ("part", parts))[:: 1 if seeks else -1]
        return rows.select("n", "id", "v", F.lit(not seeks).alias("candidate"), F.pmod(F.xxhash64("id"), F.lit(own[1])).cast("int").alias(own[0]),
                           F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]))

    cell = ["n", "group", "part", "candidate"]
    # More partitions than cells, so that few tasks get several.
    met = (dealt(usable.filter("asks"), True).unionByName(dealt(usable, False)).repartition(3 * groups * parts, *cell[:3])
           .sortWithinPartitions(*cell, "id").select(*cell, "id", "v").mapInArrow(_search(k), FOUND))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(k: int):
    """Search partitions in which the queries of each cell come before its candidates."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, queries = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if first == last:
                    continue
                *place, candidate = keys[first].tolist()
                if place != cell:
                    if queries:
                        yield queries.found()
                    cell, asked, queries = place, [], None
                rows = batch.slice(first, last - first)
                ids, v = rows.column(4).to_numpy(), rows.column(5).flatten().to_numpy().reshape(last - first, -1).astype(np.float64)
                if not candidate:
                    asked.append((ids, v))
                elif asked:
                    queries = queries or Queries(*map(np.concatenate, zip(*asked, strict=True)), k)
                    for i in range(0, len(ids), TILE):
                        queries.meet(ids[i : i + TILE], v[i : i + TILE])
        if queries:
            yield queries.found()

    return search


class Queries:
    """A group of queries, and the k best candidates that each has met."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.codes, self.steps, self.sums = _quantised(vectors)
        self.lengths = _lengths(vectors)
        self.scores = np.full((len(ids), k), -np.inf)
        self.best = np.full((len(ids), k), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with a tile of candidates, given by ascending id."""
        few = _first_copies(vectors, self.k + 1)
        ids, vectors = ids[few], vectors[few]
        codes, steps, sums = _quantised(vectors)
        lengths = _lengths(vectors)
        for first in range(0, len(self.ids), TILE):
            part = slice(first, first + TILE)
            scale = self.steps[part, None] * steps[None, :]
            rough = (self.codes[part] @ codes.T) * scale
            # |x.y - x'.y'| <= half a step on each component of either side, and a quarter of both steps where they meet
            error = scale * (self.sums[part, None] / 2 + sums[None, :] / 2 + vectors.shape[1] / 4) + 1e-9
            own = self.ids[part, None] == ids[None, :]
            bar = self.scores[part, -1]
            if len(ids) > self.k and np.isneginf(bar).any():
                low = np.where(own, -np.inf, rough - error)
                bar = np.maximum(bar, np.partition(low, -self.k, axis=1)[:, -self.k])
            asking, places = np.nonzero((rough + error >= bar[:, None]) & ~own)
            for i in range(0, len(asking), PAIRS):
                a, c = asking[i : i + PAIRS] + first, places[i : i + PAIRS]
                self._keep(a, ids[c], (vectors[c] * self.vectors[a]).sum(axis=1) / (lengths[c] * self.lengths[a]))

    def _keep(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the best of the queries that they belong to."""
        touched = np.unique(asking)
        asking = np.concatenate([asking, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, self.best[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((ids, -scores, asking))
        first = order[np.searchsorted(asking[order], touched)[:, None] + np.arange(self.k)]
        self.best[touched], self.scores[touched] = ids[first], scores[first]

    def found(self) -> pa.RecordBatch:
        at, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[at]), pa.array(self.best[at, place]), pa.array(self.scores[at, place])],
                                          names=["query_id", "vec_id", "score"])


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the vectors without those that ``most`` equal ones come before: no query can have these among its best."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, kinds, counts = np.unique(rows, return_inverse=True, return_counts=True)
    order = np.argsort(kinds, kind="stable")
    rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(order[rank < most])


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127 (held as floats, whose products are exact), step sizes, and sums of magnitudes."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x = x / _lengths(x)[:, None]
    step = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / step[:, None])
    return codes.astype(np.float32 if x.shape[1] <= 1_000 else np.float64), step, np.abs(codes).sum(axis=1)

"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. A document of a source is taken, on average, target / size times:
the whole part of that for certain, and one more time with the remaining probability. Which documents are
taken once more is decided by the cube method. It walks the vector of probabilities through directions that
change neither the expected number of words nor that of documents, until all but a few are 0 or 1. Those few
are settled by trying all their outcomes.

Documents are dealt into blocks within their source, so no task holds a whole source; what each block leaves
open is settled together in the next round.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Weights that sources get in turn, in order of their names.
WEIGHTS = (3, 1, 2)

#: Documents sampled together in one task.
BLOCK = 5_000

#: Documents left to the last step, which tries all 2**LANDING outcomes.
LANDING = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``size``.

    Sources, by code point and null last, weigh ``weights`` in turn, and share ``share`` times all words. No target is
    above ``most`` times its source's words; the excess goes to the others by weight. The ordered windows see one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_documents"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = most * F.col("source_size")
    # Sources reach their limit in order of limit / weight, so the full ones come first in that order.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(1))
    return (total.withColumn("weight", weight.cast("double")).withColumn("limit", full.cast("double"))
            .withColumn("left", share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
            .withColumn("shared", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size", "source_documents",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))).alias("target")))


def balanced_sample(chance: np.ndarray, size: np.ndarray, leave: int) -> np.ndarray:
    """Walk chances towards 0 and 1 while keeping their sum and their size-weighted sum; ``leave`` of them may stay between.

    The walk draws from a generator with a fixed seed, so equal input gives equal output.
    """
    chance = chance.astype(float).tolist()
    size = size.astype(float).tolist()
    draws = np.random.default_rng(11).random(len(chance) + 8).tolist()
    waiting = [i for i, p in enumerate(chance) if 0 < p < 1]
    waiting.reverse()
    active: list[int] = []
    while len(active) + len(waiting) > max(leave, 2):
        while len(active) < 3:
            active.append(waiting.pop())
        a, b, c = active
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if step == (0, 0, 0):
            step = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / s if s > 0 else chance[i] / -s for i, s in zip(active, step, strict=True) if s)
        down = min(chance[i] / s if s > 0 else (1 - chance[i]) / -s for i, s in zip(active, step, strict=True) if s)
        move = up if draws.pop() * (up + down) < down else -down
        for i, s in zip(active, step, strict=True):
            p = chance[i] + move * s
            chance[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        active = [i for i in active if 0 < chance[i] < 1]
        if not draws:
            draws = np.random.default_rng(len(waiting)).random(len(waiting) + 8).tolist()
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last few chances: the outcome nearest to the expected size, then to the expected number, then the first."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    if len(open_):
        outcomes = np.array(list(product((0.0, 1.0), repeat=len(open_))))
        off = np.abs(outcomes @ size[open_] - chance[open_] @ size[open_])
        number = np.abs(outcomes.sum(1) - chance[open_].sum())
        chance = chance.copy()
        chance[open_] = outcomes[np.lexsort((number, off))[0]]
    return chance


def mix(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document: adds ``mixed`` with size, source_size, target and copies.

    One row per input row, in a struct beside the untouched input in ``row``. ``size`` gives a row's words; null counts as none. A null
    source is a source of its own. Repeated rows are sampled one by one, and equal ones may fare differently. An empty table gives no rows.
    """
    # The key names a stored row: rows are written once, so it stays the same for every later read.
    rows = materialize(docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"),
                                   F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64(F.col(doc_id)).alias("deal"))
                       .withColumn("key", F.monotonically_increasing_id()))
    return (rows.join(_copies(rows, weights, share, most), "key")
            .select("row", F.struct("size", "source_size", "target", "copies").alias("mixed")))


def _copies(rows: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Per key: its source's size and target, and how often it is taken."""
    targets = materialize(source_targets(rows.select("source", "size"), weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sized = rows.select("key", "deal", "source", "size").join(
        targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    whole = F.least(F.floor(rate), F.lit(most))
    waiting = materialize(sized.select("key", "deal", "source", "size", "source_size", "target", whole.cast("int").alias("copies"),
                                       (rate - whole).alias("chance"), F.col("source_documents").alias("members")))
    largest = waiting.agg(F.max("members")).first()[0] or 0
    settled = []
    while True:
        last = largest <= BLOCK
        done = materialize(_round(waiting, last))
        settled.append(done.filter("chance = 0"))
        if last:
            break
        waiting = done.filter("chance > 0")
        members = waiting.groupBy("source").agg(F.count("*").alias("members")).withColumnRenamed("source", "named")
        waiting = waiting.drop("members").join(members, F.col("source").eqNullSafe(F.col("named"))).drop("named")
        largest = members.agg(F.max("members")).first()[0] or 0
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("key", "source_size", "target", "copies")


def _round(waiting: DataFrame, last: bool) -> DataFrame:
    """Sample every block of every source; in the last round a source is one block, and nothing stays open."""

    def sample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["deal", "size", "key"]).reset_index(drop=True)
        chance = balanced_sample(group["chance"].to_numpy(), group["size"].to_numpy(), LANDING if last else 2)
        if last:
            chance = land(chance, group["size"].to_numpy(dtype=float))
        group["copies"] = group["copies"] + (chance == 1)
        group["chance"] = np.where(chance == 1, 0.0, chance)
        return group.drop(columns="block")

    blocks: Column = F.ceil(F.col("members") / F.lit(BLOCK))
    schema = waiting.schema
    return waiting.withColumn("block", F.pmod(F.col("deal"), blocks)).groupBy("source", "block").applyInPandas(sample, schema)

"""Near-duplicate documents: an exact n-gram Jaccard join over prefix trees.

A document is the set of its word n-grams. Two documents link when their sets' Jaccard similarity reaches the
threshold. Every such link is found, or made good by other links between the same documents' groups.

1. The n-grams have one global order, by hash value. It is cut into ranges, enough of them that two similar sets, which
   differ in few n-grams, must agree in a whole range. So documents that share no range cannot link. Sets that
   share one are joined into candidate groups. Ranges made up of n-grams that many documents have are left out where that
   loses no pair, so a passage found in many documents doesn't draw them all into one group.
2. Each candidate group's sets go into a trie, most frequent n-gram first. One walk counts the overlap of every
   branch with all other sets at once. What two sets have in common up to a node is counted once for all sets below it.
   A branch is left as soon as the n-grams that remain on it can't lift any overlap to the threshold.
3. The links found make the final groups.

Equal sets are one item throughout, and a large candidate group is compared in blocks, each pair of blocks a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_groups
from tillroll.llm.shared import WordHasher, broadcast_if_small, document_key, mix64, text_slices
from tillroll.session import materialize, materialize_result

#: Sets compared in one block of a candidate group.
BLOCK = 1_000

#: A size class holds sets of up to half as many n-grams again as its smallest.
CLASS_RATIO = 1.5

#: Counters in which all documents' n-grams are counted by hash; their number doesn't grow with the corpus.
COUNTERS = 1 << 21

#: Counters sent as one row.
SLICE = 1 << 15

_SETS = "doc_id long, row long, n_shingles long, set long, keys array<long>"


def ngram_sets(texts: pa.Array, hasher: WordHasher, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as ascending 64-bit hashes; a text with fewer words is one gram, without words none."""
    for _, raw, offsets in text_slices(texts):
        words, at = hasher(raw, offsets)
        weights = mix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        count = max(len(words) - n + 1, 0)
        grams = np.zeros(count, dtype=np.uint64)
        for i in range(n):
            grams += words[i : i + count] * weights[i]
        grams = mix64(grams)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield mix64((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]


def range_keys(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with enough similarity share at least one; ``common`` marks the n-grams many documents have.

    Sets of sizes a and b that link differ in at most (100 - percent) / (100 + percent) * (a + b) n-grams, and each can spoil one
    range. With ``spare`` + 1 more ranges than that, as many agree. Every set leaves out the ``spare`` ranges with the fewest
    uncommon n-grams. Agreeing ranges rank alike in both sets, so the first of them is left out by neither.
    """
    size, keys = len(grams), []
    sums, rare = np.zeros(size + 1, dtype=np.uint64), np.zeros(size + 1, dtype=np.int64)
    np.cumsum(mix64(grams), out=sums[1:])
    np.cumsum(~common, out=rare[1:])
    own = int(np.floor(np.log(size) / np.log(CLASS_RATIO) + 1e-9))
    for number in (own, own + 1):  # a set also joins the class above if a set there can be similar
        if number > own and size * 100 < percent * CLASS_RATIO**number * (1 - 1e-9):
            continue
        differ = int((100 - percent) / (100 + percent) * 2 * CLASS_RATIO ** (number + 1) + 1e-9)
        spare = differ // 4 + 2 if differ else 0
        ranges = differ + spare + 1
        # The top 32 bits place a gram in its range, so ranges are runs of the global order.
        place = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        edges = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
        chosen = np.argsort(rare[edges[:-1]] - rare[edges[1:]], kind="stable")[: ranges - spare]
        tag = mix64(chosen.astype(np.uint64) + np.uint64(number << 40))
        keys.append(mix64(sums[edges[chosen + 1]] - sums[edges[chosen]] + tag))
    return np.concatenate(keys)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(COUNTERS - 1)).astype(np.int64)


def common_grams(texts: DataFrame, n: int) -> np.ndarray:
    """Which counters stand out: those with far more n-grams than chance gives them. Every document is counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for grams in ngram_sets(batch.column(0), hasher, n):
                np.add.at(total, _counter(grams), 1)
        yield sliced(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[number * SLICE : (number + 1) * SLICE] += np.frombuffer(counts, dtype=np.int32)
        yield sliced(np.minimum(total, 2**31 - 1).astype(np.int32))

    def sliced(total: np.ndarray) -> pa.RecordBatch:
        held = [i for i in range(COUNTERS // SLICE) if total[i * SLICE : (i + 1) * SLICE].any()]
        counts = [total[i * SLICE : (i + 1) * SLICE].tobytes() for i in held]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts, pa.binary())], names=["slice", "counts"])

    kind = "slice int, counts binary"
    total = np.zeros(COUNTERS, dtype=np.int32)
    for row in texts.select("text").mapInArrow(count, kind).repartition(COUNTERS // SLICE, "slice").mapInArrow(add, kind).collect():
        total[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], dtype=np.int32)
    return total > 3 * total.mean() + 30


def _describe(batches: Iterator[pa.RecordBatch], common: np.ndarray, n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each row's set, and the keys of each set the first time the partition meets it."""
    hasher, met = WordHasher(), set()
    for batch in batches:
        sizes, names, keys = [], [], []
        for grams in ngram_sets(batch.column(2), hasher, n):
            name = int((mix64(grams ^ np.uint64(0x5DEECE66D)).sum() + np.uint64(len(grams))).astype(np.int64)) if len(grams) else None
            sizes.append(len(grams))
            names.append(name)
            keys.append(range_keys(grams, common[_counter(grams)], percent).astype(np.int64) if name is not None and name not in met else [])
            met.add(name)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                          pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "row", "n_shingles", "set", "keys"])


def trie_links(sets: list[np.ndarray], percent: int, first_block: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets, for pairs with at least one of the first ``first_block`` sets.

    Pairs that earlier links already connect are not listed.
    """
    sizes = np.array([len(s) for s in sets])
    grams, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.argsort(-seen, kind="stable")] = np.arange(len(grams))
    owners = np.repeat(np.arange(len(sets)), sizes)
    ranks = rank[codes]
    order = np.lexsort((owners, ranks))
    holders, starts = owners[order], np.searchsorted(ranks[order], np.arange(len(grams) + 1))
    ends = np.cumsum(sizes)
    paths = [np.sort(ranks[e - s : e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
    group = np.arange(len(sets))
    is_first = np.arange(len(sets)) < first_block

    def overlap(path: np.ndarray) -> np.ndarray:
        if not len(path):
            return np.zeros(len(sets), dtype=np.int64)
        lengths = starts[path + 1] - starts[path]
        at = np.repeat(starts[path] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=len(sets))

    branch = [(0, np.zeros(len(sets), dtype=np.int64))]  # depths on the current path, with all overlaps down to there
    before = np.zeros(0, dtype=np.int64)
    for i in walk:
        path = paths[i]
        short = min(len(before), len(path))
        differs = np.flatnonzero(before[:short] != path[:short])
        depth = int(differs[0]) if len(differs) else short
        while branch[-1][0] > depth:
            branch.pop()
        if branch[-1][0] < depth:
            branch.append((depth, branch[-1][1] + overlap(path[branch[-1][0] : depth])))
        before = path
        common = branch[-1][1]
        other = (group != group[i]) & (is_first | is_first[i])
        # o / (a + b - o) >= percent / 100, for whole numbers
        need = -(-percent * (len(path) + sizes) // (100 + percent))
        if not (other & (common + np.minimum(len(path) - depth, sizes - common) >= need)).any():
            continue
        common = common + overlap(path[depth:])
        for j in np.flatnonzero(other & (common >= need)).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, j


def _link(frame: pd.DataFrame, n: int, percent: int) -> pd.DataFrame:
    """Links within one block, or between two blocks, of a candidate group."""
    frame = frame.sort_values(["part", "set"])
    sets = list(ngram_sets(pa.array(frame["text"], pa.string()), WordHasher(), n))
    names, parts = frame["set"].tolist(), frame["part"]
    first = int((parts == parts.min()).sum())
    found = [(names[i], names[j]) for i, j in trie_links(sets, percent, first)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The group of each row: doc_id, row (its document key), n_shingles (its set's size) and group (null without words).

    Documents link when 100 * intersection >= percent * union of their n-gram sets, and links are followed as far as they lead.
    A-Z count as a-z. A text with fewer than n words is one gram; null texts and texts without words have an empty set and belong to
    no group. Repeated rows are all returned. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("row"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_grams(texts, n))
    described = materialize(texts.mapInArrow(lambda rows: _describe(rows, common.value, n, percent), _SETS))
    sets = described.drop("keys")

    def candidate_groups() -> DataFrame:
        # Both sides of the join read one shuffle of the keys, which are many times as many as the documents.
        keys = described.select("set", F.explode("keys").alias("key")).filter("key is not null and set is not null").repartition("key")
        shared = keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low <> high")
        return connected_groups(materialize(keys.join(shared, "key").select("set", "low").filter("set <> low").distinct()))

    candidates = materialize_result(candidate_groups)

    # One document stands for each set; a group's sets are numbered into blocks, and every pair of blocks meets once.
    members = sets.join(candidates.withColumnRenamed("item", "set"), "set").groupBy("set").agg(F.min("row").alias("row"), F.min("root").alias("root"))
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "root").withColumn("part", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    meeting = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("part", other).alias("left"), F.greatest("part", other).alias("right")))
    dealt = (texts.join(broadcast_if_small(materialize(members)), "row")
             .select("root", "set", "part", "text", F.explode(meeting).alias("pair")))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return _link(block.drop_duplicates("set"), n, percent)

    links = materialize(dealt.groupBy("root", "pair").applyInPandas(link, "a long, b long"))
    groups = materialize_result(lambda: connected_groups(links))
    return (sets.join(broadcast_if_small(groups.withColumnRenamed("item", "set")), "set", "left")
            .select("doc_id", "row", "n_shingles", F.coalesce("root", "set").alias("group")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id among the documents its links lead to).

    Repeated rows stay, and null ids are passed over when the smallest is taken. See ``similar_groups`` for odd texts.
    """
    grouped = materialize_result(lambda: similar_groups(docs, doc_id, text, n, percent))
    smallest = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Drop near-duplicates: of each group the document with the smallest id stays, with all its columns.

    Documents without words are in no group and stay. Of rows repeated in full in id and text, one stays.
    """
    grouped = materialize_result(lambda: similar_groups(docs, doc_id, text, n, percent))
    first = (grouped.filter("group is not null").groupBy("group")
             .agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))).alias("row")).select("row"))
    dropped = grouped.filter("group is not null").select("row").join(first, "row", "left_anti").distinct()
    repeated = grouped.filter("group is not null").groupBy("row").agg(F.count("*").alias("times")).filter("times > 1").select("row")
    dropped, repeated = (broadcast_if_small(materialize(x)) for x in (dropped, repeated))
    packed = docs.select(F.struct(*docs.columns).alias("kept"), document_key(F.col(doc_id), F.col(text)).alias("row")).join(dropped, "row", "left_anti")
    once = packed.join(repeated, "row", "left_anti").unionByName(packed.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.select("kept.*")

"""Removing long passages that occur more than once in a corpus, byte for byte.

A suffix array of the whole corpus would take many times its size on disk. So only a sample of suffixes is grouped, and what
the windows of ``length`` bytes between them share is induced from it, in three steps that each look closer at less text:

1. In every window the sampled suffix, its anchor, is the one whose first bytes have the smallest hash. The choice depends on
   the window's content only, so equal windows have equal anchors. Windows of an anchor that occurs once are unique.
2. The other windows are taken in short runs, cut at fixed distances from the anchor. The bytes that all windows of a run have in
   common are its core. A run whose core occurs once has unique windows; if all runs with that core are equal, all windows repeat.
3. What is left are the runs in which a match begins or ends. Only their windows are compared one by one.

Hashes are counted for the whole corpus by Spark's aggregations. The texts are stored once, bucketed by document, so that handing
each document its repeated hashes moves no text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import document_key, mix64, powers, text_slices
from tillroll.session import materialize, new_work_folder

LENGTH = 400

#: Bytes of an anchor's suffix that are hashed to choose it.
ANCHOR = 128

#: Most windows in a run.
RUN = 16

BASE = 0x9E3779B97F4A7C15

_TABLE = mix64(np.arange(1, 257, dtype=np.uint64))
_KEPT = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}


class Windows:
    """All windows of one text, by their first byte, with the hashes that tell whether they repeat."""

    def __init__(self, data: np.ndarray, scale: tuple[np.ndarray, np.ndarray], length: int, anchor: int) -> None:
        self.length, (up, self.down) = length, scale
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_TABLE[data] * up[: len(data)], out=self.sums[1:])
        hashes = self.hashes(np.arange(len(data) - anchor + 1), anchor)
        # The upper half of a hash chooses the anchor, the first of equal ones; the lower half then holds its place.
        lowest = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        done, width = 1, length - anchor + 1
        while done < width:
            step = min(done, width - done)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            done += step
        self.places = (lowest & np.uint64(2**32 - 1)).astype(np.int64)
        self.anchors = hashes[self.places]

    def hashes(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """64-bit hashes of the ``size`` bytes from each start on."""
        # Each difference is scaled back to the first power, which makes equal bytes equal wherever they stand.
        return mix64((self.sums[starts + size] - self.sums[starts]) * self.down[starts])

    def runs(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one of these anchors: first window, number of windows, hash of the core, hash of the whole run."""
        at = np.flatnonzero(np.isin(self.anchors, anchors))
        cores = self.places[at] - (self.places[at] - at) // RUN * RUN
        new = np.ones(len(at), dtype=bool)
        new[1:] = (cores[1:] != cores[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(at)))
        starts, cores = at[first], cores[first]
        whole = self.hashes(starts, counts + self.length - 1)
        return starts, counts, self.hashes(cores, self.length - RUN + 1), mix64(whole + (counts * RUN + cores - starts).astype(np.uint64))


def _each(counts: np.ndarray) -> np.ndarray:
    """0 .. n-1 for every n in counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _texts(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[tuple[dict, np.ndarray, Windows | None]]:
    """Each row's other columns, bytes and windows (None if the text is too short for one)."""
    scale = powers(BASE, 1), powers(pow(BASE, -1, 2**64), 1)
    for batch in batches:
        others = batch.select([n for n in batch.schema.names if n != "text"]).to_pylist()
        for first, raw, offsets in text_slices(batch["text"]):
            longest = int(np.diff(offsets).max()) + 1
            if longest > len(scale[0]):
                scale = powers(BASE, 2 * longest), powers(pow(BASE, -1, 2**64), 2 * longest)
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                yield others[first + i], raw[a:b], Windows(raw[a:b], scale, length, anchor) if b - a >= length else None


def _hashes(values: list[int] | None) -> np.ndarray:
    return np.array(values or (), dtype=np.int64).view(np.uint64)


def _counted(row: int, hashes: np.ndarray, of: np.ndarray | None = None) -> pa.RecordBatch:
    """Distinct hashes of a document, how often it has each, and the hash that each belongs to."""
    found, at, times = np.unique(hashes, return_index=True, return_counts=True)
    columns = [np.full(len(found), row), found.view(np.int64), times] + ([] if of is None else [of[at].view(np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "hash", "times", "core"][: len(columns)])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the small batches of single documents into larger ones."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > 50_000:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    """Store rows bucketed by a key, so that joins on it leave them where they are."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", new_work_folder(spark, "texts"))
     .option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start anywhere else, in the same document or another.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and ``kept``, the remaining UTF-8
    bytes, in which a character can be cut. Matches are judged on the input and never cross documents. A null text is an empty one;
    repeated rows are copies of one another, and so lose all that is long enough. Other columns are ignored.
    """
    texts = _bucketed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("row"),
                                  F.col(text).cast("string").alias("text")), "row")

    def hashed(rows: DataFrame, describe: Callable[[dict, Windows], pa.RecordBatch], columns: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _joined(describe(row, windows) for row, _, windows in _texts(batches, length, anchor) if windows)

        return materialize(rows.mapInArrow(run, columns))

    def anchors_of(row: dict, windows: Windows) -> pa.RecordBatch:
        places = windows.places
        return _counted(row["row"], windows.anchors[np.append(True, places[1:] != places[:-1])])

    def runs_of(row: dict, windows: Windows) -> pa.RecordBatch:
        _, _, cores, wholes = windows.runs(_hashes(row["anchors"]))
        return _counted(row["row"], wholes, cores)

    def windows_of(row: dict, windows: Windows) -> pa.RecordBatch:
        starts, counts, cores, _ = windows.runs(_hashes(row["anchors"]))
        open_ = np.isin(cores, _hashes(row["open"]))
        at = np.repeat(starts[open_], counts[open_]) + _each(counts[open_])
        return _counted(row["row"], windows.hashes(at, length))

    def repeated(found: DataFrame) -> DataFrame:
        """The hashes each document shares with another place."""
        twice = found.groupBy("hash").agg(F.sum("times").alias("n")).filter("n > 1").select("hash")
        return found.join(twice, "hash").groupBy("row").agg(F.collect_set("hash").alias("hashes"))

    def with_texts(marks: DataFrame, how: str = "inner") -> DataFrame:
        return texts.join(marks.hint("shuffle_hash"), "row", how)

    anchors = materialize(repeated(hashed(texts.select("row", "text"), anchors_of, "row long, hash long, times long"))
                          .withColumnRenamed("hashes", "anchors"))
    runs = hashed(with_texts(anchors).select("row", "text", "anchors"), runs_of, "row long, hash long, times long, core long")
    cores = runs.groupBy("core").agg(F.sum("times").alias("n"), (F.min("hash") == F.max("hash")).alias("same")).filter("n > 1").drop("n")
    marks = runs.select("row", "core").join(cores, "core").groupBy("row").agg(
        F.collect_set(F.when(F.col("same"), F.col("core"))).alias("closed"), F.collect_set(F.when(~F.col("same"), F.col("core"))).alias("open"))
    marks = materialize(marks.join(anchors, "row"))
    single = repeated(hashed(with_texts(marks.filter("size(open) > 0")).select("row", "text", "anchors", "open"), windows_of,
                             "row long, hash long, times long")).withColumnRenamed("hashes", "single")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, windows in _texts(batches, length, anchor):
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if windows and row["anchors"]:
                starts, counts, cores, _ = windows.runs(_hashes(row["anchors"]))
                closed, open_ = np.isin(cores, _hashes(row["closed"])), np.isin(cores, _hashes(row["open"]))
                at = np.repeat(starts[open_], counts[open_]) + _each(counts[open_])
                at = at[np.isin(windows.hashes(at, length), _hashes(row["single"]))]
                np.add.at(change, np.concatenate([starts[closed], at]), 1)
                np.add.at(change, np.concatenate([(starts + counts)[closed] - 1, at]) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            values = row["doc_id"], len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, _KEPT.values(), strict=True)], names=list(_KEPT))

    return with_texts(marks.join(single, "row", "left"), "left").mapInArrow(
        lambda rows: _joined(cut(rows)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

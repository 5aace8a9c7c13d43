"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words. Here each term also has a short vector, and the products of
those vectors weigh pairs of terms, so an insult counts for more beside a group's name than alone.

Training: the labelled texts become sets of hashed terms on the executors; a bounded, repeatable
sample of those sets is fitted on Spark's driver. Scoring runs over every whole text on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.shared import WordHasher, text_slices

#: Number of buckets terms are hashed to.
BUCKETS = 1 << 20

#: A word also counts by its first 5 and 7 bytes, so that inflected and compound forms share what is learnt.
STEMS = (5, 7)

#: Most labelled documents that one model is fitted on.
TRAINING_DOCUMENTS = 20_000

#: Incidences of terms in texts that the fit weighs at once; bounds its memory beside the incidences themselves.
STRETCH = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: ``slots`` maps a bucket to its term's row in the weights, or to -1."""

    slots: np.ndarray
    bias: float
    linear: np.ndarray
    pairs: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of n texts, given (row, term) incidences without repeats."""
        return _sigmoid(_margin(self.bias, self.linear, self.pairs, rows, terms, n)[0])


def term_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct (row, bucket) incidences, by runs of rows: first row, number of rows, rows in the run, buckets."""
    for first, raw, offsets in text_slices(texts):
        hashes, at = hasher(raw, offsets, STEMS)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        both = np.unique(rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))  # by row, all kinds of term together
        yield first, len(offsets) - 1, both // BUCKETS, both % BUCKETS


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 max_documents: int = TRAINING_DOCUMENTS, max_terms: int = 4096, factors: int = 4,
                 passes: int = 400) -> ToxicityModel:
    """Fit a model on labelled texts (label 1: toxic, 0: not), joined by ``key``.

    At most ``max_documents`` labelled keys are used, those with the smallest hashes, so a rerun picks the same.
    Rows without a key or label are left out, a key labelled both ways is toxic, and a null text has no terms. With no
    labelled text, or one class only, the model gives every text that class's share (a half if there is none).
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(max_documents))
    hasher = WordHasher(letters_only=True)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, buckets in term_sets(batch.column(1), hasher):
                ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))
                part = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), lists], names=["pick", "label", "terms"])

    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(chosen), "key").select(F.xxhash64("key", "text").alias("pick"), "text", "label")
            .mapInArrow(terms, "pick long, label int, terms array<int>").toArrow().sort_by([("pick", "ascending"), ("label", "ascending")]))
    y = rows.column("label").to_numpy().astype(float)
    lists = rows.column("terms").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    del rows
    buckets = lists.flatten().to_numpy()
    owners = np.repeat(np.arange(len(y), dtype=np.int32), lists.value_lengths().to_numpy().astype(np.int64)) if len(y) else np.zeros(0, np.int32)
    return _fit(owners, buckets, y, max_terms, factors, passes)


def _fit(rows: np.ndarray, buckets: np.ndarray, y: np.ndarray, max_terms: int, factors: int, passes: int) -> ToxicityModel:
    """Keep the terms that tell the classes apart best, then descend the regularised log loss with Adam."""
    slots = np.full(BUCKETS, -1, dtype=np.int32)
    share = float(y.mean()) if len(y) else 0.5
    if not 0 < share < 1:
        return ToxicityModel(slots, 30.0 * (share > 0.5) - 30.0 * (share < 0.5), np.zeros(0), np.zeros((0, factors)))
    seen = np.bincount(buckets, minlength=BUCKETS)
    toxic = _totals(buckets, BUCKETS, lambda part: y[rows[part]])
    surprise = np.where(seen >= 3, (toxic - share * seen) ** 2 / np.maximum(share * (1 - share) * seen, 1e-9), 0)
    chosen = np.argsort(-surprise, kind="stable")[:max_terms]
    chosen = chosen[surprise[chosen] > 6.6]  # a 1 % chance under no association
    slots[chosen] = np.arange(len(chosen))
    used = slots[buckets] >= 0
    rows, terms = rows[used], slots[buckets[used]]
    weight = {"bias": np.zeros(1), "linear": np.zeros(len(chosen)),
              "pairs": np.random.default_rng(7).normal(0, 0.02, (len(chosen), factors))}
    balance = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) / len(y)  # both classes weigh the same
    first, second = ({k: np.zeros_like(v) for k, v in weight.items()} for _ in range(2))
    for step in range(1, passes + 1):
        margin, sums = _margin(weight["bias"][0], weight["linear"], weight["pairs"], rows, terms, len(y))
        error = (_sigmoid(margin) - y) * balance
        pairs = weight["pairs"]
        pull = [_totals(terms, len(chosen), lambda part, f=f: error[rows[part]] * (sums[rows[part], f] - pairs[terms[part], f])) for f in range(factors)]
        gradient = {"bias": np.array([error.sum()]),
                    "linear": _totals(terms, len(chosen), lambda part: error[rows[part]]) + 0.005 / len(y) * weight["linear"],
                    "pairs": np.stack(pull, 1) + 0.2 / len(y) * pairs}
        for k, g in gradient.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weight[k] = weight[k] - 0.05 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(slots, float(weight["bias"][0]), weight["linear"], weight["pairs"])


def _totals(places: np.ndarray, n: int, weights: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Sums by place (0 to n - 1) of the weights that ``weights`` gives for one stretch of the incidences after the other."""
    total = np.zeros(n)
    for first in range(0, len(places), STRETCH):
        part = slice(first, first + STRETCH)
        total += np.bincount(places[part], weights=weights(part), minlength=n)
    return total


def _margin(bias: float, linear: np.ndarray, pairs: np.ndarray, rows: np.ndarray, terms: np.ndarray,
            n: int) -> tuple[np.ndarray, np.ndarray]:
    """The machine's raw output for n rows, and the rows' summed term vectors."""
    sums = np.stack([_totals(rows, n, lambda part, f=f: pairs[terms[part], f]) for f in range(pairs.shape[1])], 1)
    lengths = (pairs**2).sum(1)
    squares = _totals(rows, n, lambda part: lengths[terms[part]])
    return bias + _totals(rows, n, lambda part: linear[terms[part]]) + ((sums**2).sum(1) - squares) / 2, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each whole text's score from 0 to 1; a null or empty text gets the score of a text without terms.

    All columns stay; one already named like ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c != into]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    hasher = WordHasher(letters_only=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, n, rows, buckets in term_sets(batch.column(batch.num_columns - 1), hasher):
                terms = model.slots[buckets]
                out[first : first + n] = model.scores(rows[terms >= 0], terms[terms >= 0], n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out)], names=[*kept, into])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(into, T.DoubleType())])
    return docs.select(*kept, F.col(text).cast("string").alias("__text")).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the labelled documents outside the held-out fifth."""
    return fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))

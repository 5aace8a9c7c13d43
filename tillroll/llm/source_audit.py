"""How far the sources of each language differ in the words they use.

A ``CountVectorizer`` over all documents turns each into an exact sparse vector of term counts. Terms carry their language, so every
language has its own vocabulary: the terms in enough of its documents, however many there are. Those are found first, so that the
vectorizer is fitted to them alone and not to the many rare terms. The vectors are summed by source, entry by entry, and every pair of
sources is then compared over the terms that both have; what either source's other terms add follows from how many terms it has of each
count. No vector is ever made dense, and all arithmetic is in whole numbers.

Vocabularies are fitted in slices of terms when they would outgrow the memory of one model, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.llm.shared import text_slices
from tillroll.session import materialize, new_work_folder

#: Bytes of terms, which are runs of ASCII letters and characters beyond ASCII, and each byte with A-Z as a-z.
_LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Shares of a source's words are in parts of this many.
WHOLE = 1_000_000_000

#: Added to each term's count, so that a term that a source lacks has a share too.
EXTRA = 5

#: Most terms of one fitted vocabulary; bounds what a model holds and sends to executors.
MOST_TERMS = 4_000_000

#: Bytes of text whose terms are counted at once; bounds the memory of a task.
COUNTED_BYTES = 16_000_000


@F.arrow_udf(ArrayType(StringType()))
def terms_of(text: pa.Array, lang: pa.Array) -> pa.Array:
    """A text's terms in order, A-Z as a-z, each followed by NUL and the language."""
    parts = [_terms(raw, offsets, lang.slice(first, len(offsets) - 1)) for first, raw, offsets in text_slices(text)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def _terms(raw: np.ndarray, offsets: np.ndarray, langs: pa.Array) -> pa.Array:
    """The terms of several texts, given as UTF-8 bytes and where each text starts and ends in them."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _LETTERS[raw]
    first = inside[1:-1] & ~inside[:-2]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[1:-1][edges]
    # Without what separates them, terms follow one another, and each starts after as many bytes as earlier ones have.
    letters = _LOWER[raw[inside[1:-1]]]
    starts = np.flatnonzero(first[inside[1:-1]])
    bounds = np.append(starts, len(letters)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    upto = np.searchsorted(np.flatnonzero(first), offsets).astype(np.int32)
    endings = langs.cast(pa.string()).take(pa.array(np.repeat(np.arange(len(langs)), np.diff(upto))))
    return pa.ListArray.from_arrays(pa.array(upto), pc.binary_join_element_wise(terms, endings, "\0"))


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For part of the documents at a time, each term and how many of them have it."""
    for batch in batches:
        for first, raw, offsets in text_slices(batch["text"], COUNTED_BYTES):
            lists = _terms(raw, offsets, batch["lang"].slice(first, len(offsets) - 1))
            coded = lists.values.dictionary_encode()
            rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            pairs = np.sort(rows * len(coded.dictionary) + coded.indices.to_numpy())
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
            numbers = np.bincount(pairs % max(1, len(coded.dictionary)), minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(numbers, pa.int64())], names=["term", "docs"])


def _slices(docs: DataFrame, least_docs: int, most_terms: int) -> int:
    """In how many slices to fit a vocabulary of the terms that are in enough rows."""
    terms = docs.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    return 1 + terms.filter(F.col("count") >= least_docs).count() // most_terms


def term_counts(docs: DataFrame, least_docs: int = 30, most_terms: int = MOST_TERMS) -> DataFrame:
    """How often each source uses each kept term: lang, source, term, count. ``docs`` has text, lang and source without nulls."""
    spark = docs.sparkSession
    found = docs.select("text", "lang").mapInArrow(_documents_with, "term string, docs long")
    kept = materialize(found.groupBy("term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).select(F.array("term").alias("terms")))
    docs = docs.select("lang", "source", terms_of(F.col("text"), F.col("lang")).alias("terms"))
    slices, parts = _slices(kept, 1, most_terms), []
    for number in range(slices):
        chosen = kept.filter(F.pmod(F.xxhash64("terms"), F.lit(slices)) == number)
        # A vocabulary must not be empty, so it is fitted with a term that no document has.
        marker = spark.range(1).select(F.array(F.lit("\0")).alias("terms"))
        model = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=2**31 - 1).fit(chosen.unionByName(marker))
        folder = new_work_folder(spark, "term-counts")
        model.write().save(folder)
        vocabulary = spark.read.parquet(f"{folder}/data").select(F.posexplode("vocabulary").alias("index", "term"))
        vectors = model.transform(docs).select("lang", "source", F.unwrap_udt("counts").alias("counts"))
        entries = vectors.select("lang", "source", F.explode(F.arrays_zip("counts.indices", "counts.values")).alias("entry"))
        sums = entries.groupBy("lang", "source", F.col("entry.indices").alias("index")).agg(F.sum("entry.values").cast("long").alias("count"))
        parts.append(materialize(sums.join(vocabulary, "index").select("lang", "source", F.substring_index("term", "\0", 1).alias("term"), "count")))
    return reduce(DataFrame.unionByName, parts)


def share(count: Column, words: Column, terms: Column) -> Column:
    """A term's share of a source's words, in parts of ``WHOLE``, rounded down, plus one; 0 where a language keeps no term."""
    parts = (count + EXTRA).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    among = (words + EXTRA * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", parts, F.nullif(among, F.lit(0)))).otherwise(0)


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text: str = "text", lang: str = "lang",
                  source: str = "source", most_terms: int = MOST_TERMS) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value, rank (from 1, by value, then item).

    Part ``pair`` has a row for each other source of the language, with the sum of the differences between both sources' shares of every
    kept term. Part ``term`` has the ``top`` terms whose share in the source exceeds that in the whole language by most. A null text,
    language or source is an empty one, and repeated rows count each time. Sources without kept terms have equal shares of all terms.
    Other columns are ignored. The result grows with the square of a language's number of sources.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("text", text), ("lang", lang), ("source", source))))
    counts = term_counts(docs, least_docs, most_terms)
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("count").alias("all_count"))
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_count").alias("all_words"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count("*").alias("own"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = materialize(sources.withColumn("base", share(F.lit(0), F.col("words"), F.col("kept"))))
    shares = materialize(counts.join(sources, ["lang", "source"]).join(vocabulary, ["lang", "term"]).select(
        "lang", "source", "term", "base", share(F.col("count"), F.col("words"), F.col("kept")).alias("share"),
        share(F.col("all_count"), F.col("all_words"), F.col("kept")).alias("usual")))

    terms = shares.filter("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                  (F.col("share") - F.col("usual")).alias("value"))
    return _ranked(_differences(sources, shares)).unionByName(_ranked(terms).filter(F.col("rank") <= top))


def _differences(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language.

    As if no term were shared, each source's terms are set against the other's share of a term it lacks (``base``); terms of both
    sources are then put right. Equal shares of a source are taken together.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", *(F.col(c).alias(f"{name}_{c}") for c in rows.columns if c != "lang"))

    a, b = side(sources, "a"), side(sources, "b")
    alone = side(shares.groupBy("lang", "source", "share").count(), "a").join(b, "lang").filter("a_source <> b_source")
    alone = alone.groupBy("lang", "a_source", "b_source").agg(F.sum(F.expr("a_count * abs(a_share - b_base)")).alias("alone"))
    turned = alone.select("lang", F.col("a_source").alias("b_source"), F.col("b_source").alias("a_source"), F.col("alone").alias("other_alone"))

    known = shares.select("lang", "term", "source", "share", "base")
    both = side(known, "a").withColumnRenamed("a_term", "term").join(side(known, "b").withColumnRenamed("b_term", "term"), ["lang", "term"])
    both = both.filter("a_source < b_source").groupBy("lang", "a_source", "b_source").agg(F.sum(F.expr(
        "abs(a_share - b_share) - abs(a_share - b_base) - abs(a_base - b_share) + abs(a_base - b_base)")).alias("common"))

    keys = ["lang", "a_source", "b_source"]
    pairs = a.join(b, "lang").filter("a_source < b_source").join(alone, keys, "left").join(turned, keys, "left").join(both, keys, "left")
    value = F.expr("(a_kept - a_own - b_own) * abs(a_base - b_base) + coalesce(alone, 0) + coalesce(other_alone, 0) + coalesce(common, 0)")
    ways = (F.struct(F.col(f"{x}_source").alias("source"), F.lit("pair").alias("part"), F.col(f"{y}_source").alias("item")) for x, y in ("ab", "ba"))
    return pairs.select("lang", F.explode(F.array(*ways)).alias("way"), value.alias("value")).select("lang", "way.*", "value")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))

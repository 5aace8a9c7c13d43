"""Intermediate tables: what is stored, and what is deleted once it isn't needed."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from tillroll.llm import line_dedup, ngram_join
from tillroll.session import checkpoint_root, materialize, materialize_result


def stored(spark) -> set[str]:
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/stage-*"))


def test_only_the_result_stays(spark):
    outer = materialize(spark.range(5))
    before = stored(spark)

    def make():
        inner = materialize_result(lambda: materialize(outer.withColumn("x", F.col("id") * 2)).filter("x > 2"))
        return materialize(inner).select("x")

    result = materialize_result(make)
    assert len(stored(spark) - before) == 1 and stored(spark) > before
    assert sorted(r["x"] for r in result.collect()) == [4, 6, 8] and outer.count() == 5


def test_deduplication_leaves_little_behind(spark):
    texts = [(i, f"the same line of seven words {i % 3}\nanother line with its own number {i}") for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for remove in (line_dedup.remove_repeated_lines, ngram_join.keep_one_of_each_group):
        before = stored(spark)
        assert remove(docs).count() > 0
        assert len(stored(spark) - before) <= 3

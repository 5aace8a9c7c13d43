"""The audit of sources against SQL that compares every term of every two sources, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from importlib import resources

import duckdb
import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tillroll.llm import source_audit

DOCS = "text string, lang string, source string, terms string"


@pytest.fixture(scope="module")
def docs(spark):
    """Three languages (one null), sources without texts or words, repeated rows, and a column named like an inner one."""
    draw = random.Random(2)
    words = ["Apfel", "apfel", "Été", "été", "don't", "x1y", "東京", "ab"] + [f"{a}{b}" for a in "abcdef" for b in "ghijkl"]
    rows = [(" ".join(draw.choices(words[draw.randrange(20):], k=draw.randrange(60))), draw.choice(["de", "de", "fr", None]),
             draw.choice(["web", "web", "web", "book", None, "news"]), "kept") for _ in range(500)]
    rows += [(None, "de", "silent", None), ("", "de", "silent", None), ("12 -- 34", "fr", "numbers", None), ("few words", "xx", "a", ""), ("few words", "xx", "b", "")]
    return spark.createDataFrame(rows + rows[:50], DOCS)


def expected(docs) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return sorted(con.execute(resources.files("tillroll.llm").joinpath("sql/source_differences.sql").read_text()).fetchall())


def test_audit_matches_sql(docs):
    found = sorted(map(tuple, source_audit.audit_sources(docs).collect()))
    assert found == expected(docs)
    assert {r[4] for r in found if r[0] == "xx"} == {0}


def test_vocabulary_in_slices_gives_the_same_result(docs, monkeypatch):
    filled = docs.select("text", "lang", "source").fillna("")
    whole = sorted(map(tuple, source_audit.term_counts(filled).collect()))
    monkeypatch.setattr(source_audit, "_slices", lambda *_: 3)
    assert whole and whole == sorted(map(tuple, source_audit.term_counts(filled).collect()))


def test_large_vocabularies_need_several_slices(docs):
    terms = docs.fillna("").select("text", source_audit.terms_of(F.col("text"), F.col("lang")).alias("terms"))
    assert source_audit._slices(terms, 30, 10**6) == 1
    assert source_audit._slices(terms, 30, 20) > 1


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], DOCS)).isEmpty()


def test_terms_equal_those_of_a_pattern(spark):
    """Texts made up of letters and breaks of all kinds, many of them empty or without a break at either end."""
    draw = random.Random(3)
    rows = [("".join(draw.choices("aBZz@[`{ É東1-\n\x7f\0", k=draw.randrange(9))), draw.choice(["en", "", "dé"])) for _ in range(2_000)]
    found = spark.createDataFrame(rows, "text string, lang string").select("text", "lang", source_audit.terms_of(F.col("text"), F.col("lang")).alias("terms"))
    lower = {i: i + 32 for i in range(65, 91)}
    for text, lang, terms in found.collect():
        assert terms == [f"{t.translate(lower)}\0{lang}" for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]


def test_vectorizer_is_fitted_to_kept_terms_only(spark, monkeypatch):
    fitted = []

    class Watched(CountVectorizer):
        def fit(self, rows):
            fitted.extend(t for row in rows.collect() for t in row.terms if t != "\0")
            return super().fit(rows)

    monkeypatch.setattr(source_audit, "CountVectorizer", Watched)
    rows = [("often often twice" if i < 2 else f"often rare{chr(97 + i)}", "en", "web") for i in range(9)]
    counts = source_audit.term_counts(spark.createDataFrame(rows, "text string, lang string, source string"), least_docs=3)
    assert [tuple(r) for r in counts.collect()] == [("en", "web", "often", 11)]
    assert fitted == ["often\0en"]

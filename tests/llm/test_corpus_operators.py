"""Corpus operators on small rows built here, held against brute force, round trips and odd rows.

All texts, pages and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.llm import fingerprints, line_dedup, main_text, mixing, neighbours, ngram_join, packing, repeats, secret_scan, toxicity
from tillroll.session import new_work_folder

DOCS = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, short, empty and null texts, a null id, a repeated row, and a column with a clashing name."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(words(2, 300))), (5, "two words"), (6, "TWO words"),
            (7, ""), (8, None), (None, " ".join(words(3, 40))), (9, " \n "), (4, " ".join(words(2, 300)))]
    return spark.createDataFrame(rows, DOCS).withColumn("row", F.lit("kept"))


def test_near_duplicates_match_brute_force(docs):
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, n=4, percent=85).collect()}
    assert found == {(1, 297, 1), (2, 297, 1), (3, 297, 1), (4, 297, 4), (5, 1, 5), (6, 1, 5), (7, 0, 7), (8, 0, 8), (None, 37, None), (9, 0, 9)}


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each_group(docs, n=4, percent=85)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9]


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.near_duplicates(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert packing.pack(none).isEmpty()
    assert mixing.mix(none.withColumn("source", F.lit("a")), F.lit(1)).isEmpty()
    assert fingerprints.compare_with_edits(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty()
    assert secret_scan.scan_secrets(none, new_work_folder(spark, "ledger")).isEmpty()


def test_repeated_passages_match_brute_force(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    wanted = []
    for doc_id, t in texts:
        gone = {k for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for k in range(i, i + 400)}
        wanted.append((doc_id or 0, len(gone), hashlib.sha256(bytes(b for i, b in enumerate(t) if i not in gone)).hexdigest()))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["kept_sha256"]) for r in found) == sorted(wanted)


def test_similar_lines_stay_once(spark):
    line = " ".join(words(5, 60))
    rows = [(1, f"{line}\nshort line"), (2, f"{line.upper()}!\nshort line"), (3, f"{' '.join(words(6, 30))}\n{line}"), (4, None), (5, "")]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {1: f"{line}\nshort line", 3: " ".join(words(6, 30)), 4: None, 5: ""}


def test_equal_lines_of_any_length_stay_once(spark):
    rows = [(1, "All rights reserved\n\nकी\n東京都は日本の首都です"), (2, "all rights reserved.\n\nका\nnew"), (3, "東京都は日本の首都です。\n--\nNew!"), (4, "--")]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {1: rows[0][1], 2: "\nका\nnew", 4: "--"}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lines_with_changed_words_match_brute_force(spark):
    draw, lines = random.Random(7), []
    for n in (5, 8, 9, 10, 12, 15, 20, 30, 40, 50):
        for turn in range(3):
            line = words(100 * n + turn, n)
            near = list(line)
            for place in draw.sample(range(n), max(1, n // 5)):
                near[place] = "".join(draw.choices("stuvwxyz", k=5))
            lines += [" ".join(line), " ".join(near)]
    lines += ["東京都は日本の首都であり世界でも大きな都市です", "東京都は日本の首都であり世界でも小さな都市です"]
    wanted = {i for i, b in enumerate(lines) if any(
        abs(len(a) - len(b)) <= (room := max(len(a), len(b)) // 5) and edit_distance(a, b) <= room for a in lines[:i])}
    kept = {r["doc_id"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()}
    assert len(wanted) > 25 and set(range(len(lines))) - kept == wanted


def test_edit_distances_within_a_bound(spark):
    draw, pairs = random.Random(3), []
    for _ in range(300):
        a = draw.choices(["ab", "abc", "b", "cab", "dd", "東京"], k=draw.randrange(1, 9))
        b = list(a)
        for _ in range(draw.randrange(1, 4)):
            at = draw.randrange(len(b) + 1)
            b[at:at + draw.randrange(2)] = draw.choices(["ab", "x", "abcd"], k=draw.randrange(2))
        if b and a != b:
            pairs.append((" ".join(a), " ".join(b), draw.randrange(8)))
    found = spark.createDataFrame(pairs, "a string, b string, room int").select("a", "b", "room", line_dedup.within(F.col("a"), F.col("b"), F.col("room")).alias("near"))
    assert [tuple(r) for r in found.collect()] == [(a, b, room, edit_distance(a, b) <= room) for a, b, room in pairs]


def test_added_words_count_towards_the_distance(spark):
    line = [f"w{i}" for i in range(20)]
    pairs = [(" ".join(line), " ".join(line[:at] + ["added", "words"] + line[at:]), room) for at in (0, 7, 20) for room in (11, 12)]
    pairs += [(b, a, room) for a, b, room in pairs]
    near = spark.createDataFrame(pairs, "a string, b string, room int").select(line_dedup.within(F.col("a"), F.col("b"), F.col("room")).alias("near"))
    assert [r.near for r in near.collect()] == [room == 12 for _, _, room in pairs]


def test_long_lines_have_the_smallest_runs(spark):
    lines = [" ".join(f"w{i * k}" for i in range(n)) for k, n in ((1, 15), (1, 16), (3, 16), (5, 200))]
    rows = line_dedup._lines(spark.createDataFrame(list(enumerate(lines)), DOCS), "doc_id", "text")
    marks = {r.hash: r.runs for r in line_dedup.line_marks(rows).collect()}
    for r in rows.select("hash", "words", "runs", line_dedup.run_sketch(F.col("line")).alias("smallest")).collect():
        assert (r.runs is None) == (r.words >= line_dedup.LONG) != (marks[r.hash] is None)
        assert r.smallest[0] in (r.runs or marks[r.hash])


def test_packing_holds_every_word_once(docs):
    bins = packing.pack(docs, lengths=(64, 128)).collect()
    spans = sorted((d or 0, a, b) for r in bins for d, a, b in zip(r["doc_ids"], r["starts"], r["ends"], strict=True))
    assert all(r["used"] <= r["capacity"] and r["capacity"] in (64, 128) for r in bins)
    assert sum(b - a for _, a, b in spans) == 5 * 300 + 2 * 2 + 40
    assert [s for s in spans if s[0] == 1] == [(1, 0, 128), (1, 128, 256), (1, 256, 300)]


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.randint(0, 500)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(table, F.col("size")).select("row.*", F.col("mixed.target").alias("target"), F.col("mixed.copies").alias("copies"))
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert mixed.count() == 600 and len(totals) == 4
    assert all(abs(r["taken"] - r["target"]) < 500 for r in totals)
    assert sum(r["target"] for r in totals) == pytest.approx(1.5 * sum(s for *_, s in rows))
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixed.collect()), key=str)


def test_nearest_vectors_match_a_full_search(spark):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(0, 1) for _ in range(8)] for i in range(60)} | {60: [0.0] * 8, 61: [float("nan")] * 8, 62: None}
    vectors[7] = vectors[3]
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=3).collect()

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5

    for q in range(0, 60, 10):
        wanted = sorted((-cosine(vectors[q], vectors[i]), i) for i in range(60) if i != q)[:3]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in wanted]
    assert {r["query_id"] for r in found} == set(range(0, 60, 10))


def test_nearest_vectors_never_pass_through_the_driver(spark, capsys):
    table = spark.range(3_000).select(F.col("id").alias("vec_id"), F.array(*(F.cos(F.col("id") * i) for i in range(1, 9))).alias("embedding"))
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 60 * 5
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_nearest_of_many_equal_vectors_have_the_smallest_ids(spark):
    table = spark.range(5_000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in neighbours.nearest(table, F.col("vec_id").isin(2, 4_000), k=3).collect()}
    assert found == {(2, 1): 0, (2, 2): 1, (2, 3): 3, (4_000, 1): 0, (4_000, 2): 1, (4_000, 3): 2}


def test_secrets_are_scanned_once_and_found_everywhere(spark):
    text = "the password = 'abcdefghijkl123' and more"
    table = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "token: short")], DOCS)
    ledger = new_work_folder(spark, "ledger")
    for _ in range(2):
        found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.scan_secrets(table, ledger).collect()}
        span = re.search(r"password = 'abcdefghijkl123", text).span()
        assert found == {1: [("assign", *span)], 2: [("assign", *span)], 3: [], 4: []}
    assert spark.read.parquet(ledger).count() == 3 * len(secret_scan.RULES)


def test_fingerprints_locate_an_edit():
    lines = [" ".join(words(i, 12)) for i in range(40)]
    a, same = fingerprints.fingerprint("\n".join(lines)), fingerprints.fingerprint("\n".join(lines))
    lines[20] = " ".join(words(99, 12))
    b = fingerprints.fingerprint("\n".join(lines))
    assert a == same and fingerprints.likeness(a, same) == 1
    assert fingerprints.changed_paragraphs(a, b) == [(1, 4)]
    assert 0.9 < fingerprints.likeness(a, b) < 1
    assert fingerprints.likeness(a, fingerprints.fingerprint("")) == 0


def test_short_texts_are_like_their_edited_versions():
    for text, edited in (("one phrase of only seven short words", "one phrase of only seven other ones"), ("東京都は日本の首都です", "東京都は日本の首都だ"),
                         ("東京都は日本の首都です" * 30, "東京都は日本の首都です" * 20 + "大阪は大きな都市です" * 10)):
        a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
        assert 0.5 < fingerprints.likeness(a, b) < 1
        assert fingerprints.changed_paragraphs(a, b) == [(0, 0)]
    assert fingerprints.likeness(a, fingerprints.fingerprint("")) == 0


def test_main_text_of_pages():
    prose = "This is the story of a town and of the people that were in it for many years with their work."
    page = (f'<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">{prose}</div>'
            f'<div><p>{prose}</p><p>Short &amp; <b>sweet</b>.</p></div><div id="comments"><p>{prose}</p></div><footer>(c)</footer>')
    assert main_text.main_text(page) == f"{prose}\nShort & sweet."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_pages_without_clear_content_keep_their_open_blocks():
    polish = "Miasto leży nad rzeką, a jego mieszkańcy od wielu lat pracują w porcie, w stoczni oraz w małych warsztatach."
    page = '<body><nav>Menu</nav><div><h1>Title</h1><p>{}</p><p>Short.</p></div><p><a href="/">All pages</a></p><div class="sidebar">Side</div>'
    assert main_text.main_text(page.format(polish)) == f"Title\n{polish}\nShort."
    assert main_text.main_text(page.format("Brief.")) == "Title\nBrief.\nShort."


def test_toxicity_separates_held_out_texts(spark):
    rows = [(i, " ".join(words(i, 30) + (["blockhead"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id < 200"))
    scored = toxicity.score_toxicity(table.filter("doc_id >= 200"), model).collect()
    assert all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], DOCS), model).collect()
    assert odd[0]["toxicity"] == odd[1]["toxicity"] < 0.5


def test_toxicity_fit_needs_little_memory_beside_its_input():
    draw = np.random.default_rng(5)
    rows = np.sort(draw.integers(0, 2_000, 4_000_000)).astype(np.int32)
    toxic = (np.arange(2_000) % 2).astype(float)
    terms = np.where(toxic[rows] > 0, draw.integers(0, 60, len(rows)), draw.integers(30, 90, len(rows))).astype(np.int32)
    tracemalloc.start()
    try:
        toxicity._fit(rows, terms, toxic, 4_096, 4, passes=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 160_000_000

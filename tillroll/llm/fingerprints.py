"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

The leaves are phrases of a few words. A paragraph's hash covers its phrases, a section's hash its paragraphs,
and the root all sections. Equal roots mean equal texts. Where two trees differ, only differing branches have to
be opened to find the edit. The fingerprint is the tree as text, so it can be stored and compared without the document.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Up to eight words of a line, ended early after a word with closing punctuation or after 32 characters of a longer one.
PHRASE = re.compile(r"(?:\S{0,31}[^\s.,;:!?]\s+){0,7}\S{1,32}")

#: Texts of so many phrases at most also keep the hashes of short runs of characters, as phrases are too coarse to compare them.
FEW, RUN = 8, re.compile(r"\S{1,3}")

#: Paragraphs (lines) to a section; blank lines also end one.
SECTION = 16


def _short(parts: bytes, size: int = 3) -> str:
    return urlsafe_b64encode(blake2b(parts, digest_size=size).digest()).decode()


def fingerprint(text: str) -> str:
    """``root|section/section/...``; a section is ``hash:paragraph paragraph ...``, a paragraph its phrases' 4-character hashes.
    Where a text has few phrases, ``|`` and the hashes of its words, cut into runs of three characters, follow.

    The root is the SHA-256 of the text and of the tree below it, so white space counts for equality though it is in no phrase.
    """
    sections: list[list[str]] = [[]]
    for line in text.split("\n"):
        leaves = "".join([_short(p.encode()) for p in PHRASE.findall(line)])
        if leaves:
            if len(sections[-1]) == SECTION:
                sections.append([])
            sections[-1].append(leaves)
        elif sections[-1]:
            sections.append([])
    body = "/".join(f"{_short(' '.join(s).encode(), 6)}:{' '.join(s)}" for s in sections if s)
    root = sha256(sha256(text.encode()).digest() + body.encode()).hexdigest()[:32]
    few = sum(len(p) for s in sections for p in s) <= 4 * FEW
    return f"{root}|{body}|{''.join([_short(r.encode()) for r in RUN.findall(text)])}" if few else f"{root}|{body}"


def _hashes(joined: str) -> Iterator[str]:
    for i in range(0, len(joined), 4):
        yield joined[i : i + 4]


def _leaves(section: str) -> Iterator[str]:
    for paragraph in section.partition(":")[2].split(" "):
        yield from _hashes(paragraph)


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1; equal roots give 1.

    If both texts have few phrases, it is the share of their short runs of characters.
    Sections with equal hashes count in full without being opened.
    """
    (root_a, body_a, *runs_a), (root_b, body_b, *runs_b) = a.split("|"), b.split("|")
    if root_a == root_b:
        return 1.0
    if runs_a and runs_b:
        left, right = Counter(_hashes(runs_a[0])), Counter(_hashes(runs_b[0]))
        total = left.total() + right.total()
        return 2 * (left & right).total() / total if total else 1.0
    mine, other = Counter(body_a.split("/") if body_a else ()), Counter(body_b.split("/") if body_b else ())
    same = mine & other
    shared = sum(n * sum(1 for _ in _leaves(s)) for s, n in same.items())
    left, right = (Counter(x for s in (tree - same).elements() for x in _leaves(s)) for tree in (mine, other))
    total = 2 * shared + left.total() + right.total()
    return 2 * (shared + (left & right).total()) / total if total else 1.0


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """Where b differs from a: (section, paragraph) places in b whose branch a does not have."""
    known_sections = set(a.split("|")[1].split("/"))
    known = {p for s in known_sections for p in s.partition(":")[2].split(" ")}
    return [(i, j) for i, s in enumerate(b.split("|")[1].split("/")) if s and s not in known_sections
            for j, p in enumerate(s.partition(":")[2].split(" ")) if p not in known]


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
#: Both fingerprints share a column while stored, where the codec finds what they have in common.
_STORED = ("doc_id long, n_chars long, edited_sha256 string, marks array<string>, near_edited double, near_next double, "
           "part int, edge string, text string")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited version of it, and measure how alike they are.

    The edit replaces the last third by as much of the start of the next document, by descending id (the last one's next is
    the first). ``near_edited`` and ``near_next`` give the likeness to the edited text and to the next document. A null text is an
    empty one; null ids come last; rows with equal ids follow one another by a hash of the text; a single row is its own next one.

    One ordered shuffle brings neighbours together. Only the last row of a partition waits for the next partition's first row;
    those few are joined in a second step.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    stage = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
                        .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .withColumn("part", F.spark_partition_id()).mapInArrow(_neighbours, _STORED), compression="zstd")
    last, first = stage.filter("edge = 'last'"), stage.filter("edge = 'first'")
    # One row per partition that has rows: which partition follows it.
    following = last.select("part").withColumn("next", F.lead("part").over(Window.orderBy("part")))
    following = following.withColumn("next", F.coalesce("next", F.min("part").over(Window.partitionBy(F.lit(1)))))
    pairs = last.select("part", "doc_id", "text").join(following, "part").join(
        first.select(F.col("part").alias("next"), F.col("text").alias("next_text")), "next")
    compared = stage.filter("edge is null").withColumns({"fingerprint": F.col("marks")[0], "edited_fingerprint": F.col("marks")[1]})
    return compared.select(*(c.split()[0] for c in COMPARED.split(", "))).unionByName(
        pairs.select("doc_id", "text", "next_text").mapInArrow(_pairs, COMPARED))


def _compare(doc_id: int | None, text: str, mark: str, following: str, next_mark: str) -> tuple:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    edited_mark = mark if edited == text else fingerprint(edited)
    return (doc_id, len(text), sha256(edited.encode()).hexdigest(), mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; the partition's first and last texts go on as edges."""
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            mark = fingerprint(text)
            if before is None:
                rows.append((None,) * 6 + (part, "first", text))
            else:
                key, size, digest, *marks, near_edited, near_next = _compare(*before, text, mark)
                rows.append((key, size, digest, marks, near_edited, near_next, None, None, None))
            before = (doc_id, text, mark)
        yield _table(rows, _STORED)
    if before is not None:
        yield _table([(before[0],) + (None,) * 5 + (part, "last", before[1])], _STORED)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _table([_compare(doc_id, text, fingerprint(text), following, fingerprint(following))
                      for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True)], COMPARED)

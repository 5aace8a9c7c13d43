"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest permitted sequence. Pieces go, longest first, into
the open bin they fill best. A piece that fits no open bin opens one of the permitted length that is expected
to cost least for each word it will hold. At the end each bin shrinks to the shortest permitted length that
still holds its content.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import WORD, word_count
from tillroll.session import materialize

LENGTHS = (512, 1024, 2048, 4096)

#: Fixed cost of a sequence, in words, beside its length.
OVERHEAD = 32

#: Pieces packed together in one task, some hundreds of sequences; more of them gain next to nothing.
PIECES = 2_000

#: A word and the white space after it.
SPACED_WORD = WORD + r"[\x20\x09-\x0D]*"

BINS = ("block int, bin int, capacity int, used int, doc_ids array<long>, starts array<long>, ends array<long>")


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> Iterator[tuple[int, list[int]]]:
    """Pack sizes, given largest first; yields each bin's final length and the places of its sizes in the list."""
    rest = sum(sizes)
    rooms: list[int] = []  # distinct free rooms, ascending
    having: dict[int, list[int]] = defaultdict(list)
    bins: list[list[int]] = []
    used: list[int] = []
    for place, size in enumerate(sizes):
        at = bisect_left(rooms, size)
        rest -= size
        if at < len(rooms):
            room = rooms[at]
            chosen = having[room].pop()
            if not having[room]:
                del rooms[at]
        else:
            def cost(length: int, size: int = size) -> float:
                return (length + overhead) / min(length, size + rest)

            room = min((n for n in lengths if n >= size), key=cost)
            chosen = len(bins)
            bins.append([])
            used.append(0)
        bins[chosen].append(place)
        used[chosen] += size
        if room > size:
            if not having[room - size]:
                insort(rooms, room - size)
            having[room - size].append(chosen)
    for places, total in zip(bins, used, strict=True):
        yield min(n for n in lengths if n >= total), places


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lengths: tuple[int, ...] = LENGTHS,
         overhead: int = OVERHEAD, texts: bool = False) -> DataFrame:
    """Pack whole texts, measured in words, into sequences; one row per sequence.

    Returns ``bin_id``, ``capacity`` (its length), ``used`` (words in it), and for its pieces in order ``doc_ids``,
    ``starts`` and ``ends`` (word positions in the document, end exclusive). Each word of each row is in exactly one
    sequence; rows that repeat are packed as often as they occur. Texts that are null or without words need no
    place and are in no sequence. A null id stays null. Other columns are ignored.

    With ``texts``, the column of that name has each piece's text, white space between its words included. Ask for it where
    the texts are not stored under their ids, or ids repeat.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    bins = BINS + ", texts array<string>" * texts
    counted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), word_count(F.col(text)).alias("words"),
                          *[F.regexp_extract_all(F.col(text), F.lit(SPACED_WORD), F.lit(0)).alias("spaced")] * texts)
    piece = F.rtrim(F.array_join(F.slice("spaced", F.col("start").cast("int") + 1, longest), ""), F.lit(" \t\n\v\f\r")).alias("text")
    pieces = materialize(
        counted.filter("words > 0")
        .select("doc_id", "words", *["spaced"] * texts, F.explode(F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.lit(longest).cast("long"))).alias("start"))
        .select("doc_id", "start", F.least(F.col("start") + longest, F.col("words")).alias("end"), *[piece] * texts), "zstd")
    blocks = -(-pieces.count() // PIECES) or 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(size=group["end"] - group["start"]).sort_values(["size", "doc_id", "start"], ascending=[False, True, True])
        ids = [None if pd.isna(x) else int(x) for x in group["doc_id"]]
        columns = [ids, *(group[c].tolist() for c in ("start", "end", *["text"] * texts))]
        sizes = group["size"].tolist()
        rows = []
        for number, (capacity, places) in enumerate(best_fit(sizes, lengths, overhead)):
            rows.append((int(group["block"].iloc[0]), number, capacity, sum(sizes[i] for i in places),
                         *([column[i] for i in places] for column in columns)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in bins.split(", ")])

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)).cast("int"))
    return (dealt.groupBy("block").applyInPandas(fill, bins)
            .select(F.concat_ws("-", "block", "bin").alias("bin_id"), "capacity", "used", "doc_ids", "starts", "ends", *["texts"] * texts))

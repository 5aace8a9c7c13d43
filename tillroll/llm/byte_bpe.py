"""Byte-level byte-pair encoding of texts, and its exact inverse.

A vocabulary of this kind writes each of the 256 byte values as one printable character, so that any text can be spelt with it. Texts
are split into words, numbers, signs and white space; the ``tokenizers`` library encodes each distinct piece, spelt that way, over
Arrow batches. Long texts are worked through in parts, cut where white space begins, as no token crosses that border. Decoding looks up
each id's bytes; characters that were split between tokens become whole again when all their tokens are there.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Name of the vocabulary's file in a folder of tokenizers.
VOCABULARY = "byte_bpe_50k.json"

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split pattern that the vocabulary was made with.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Where a long text can be cut.
BORDER = regex.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")

#: Characters, and tokens, worked on at once.
AT_ONCE = 2_000_000

#: Distinct pieces whose tokens a task remembers; more are encoded again.
REMEMBERED = 300_000


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary as JSON text, from a folder of tokenizers (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> str:
    """The character that stands for each byte, in byte order: itself if it is visible in Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


def token_bytes(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes one after the other by id, and where each starts (and the last one ends). Special tokens have no bytes."""
    tokenizer, values = Tokenizer.from_str(vocabulary), {c: b for b, c in enumerate(byte_characters())}
    special = tokenizer.get_added_tokens_decoder()
    spelt = {i: b"" if i in special else bytes(values[c] for c in token) for token, i in tokenizer.get_vocab().items()}
    ordered = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum([0, *map(len, ordered)])


def each(counts: np.ndarray) -> np.ndarray:
    """0 .. n-1 for every n in counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Encoder:
    """Encodes texts; special tokens in them are ordinary text. The tokens of pieces seen before are remembered."""

    def __init__(self, vocabulary: str) -> None:
        self.model = Tokenizer.from_str(vocabulary).model
        self.spelling = dict(enumerate(byte_characters()))
        self.lengths = np.diff(token_bytes(vocabulary)[1])
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            spelt = piece.encode().decode("latin-1").translate(self.spelling)
            self.known[piece] = array("i", [token.id for token in self.model.tokenize(spelt)]).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many tokens each text has, and of all tokens in order: ids, first and last character (exclusive).

        Tokens that hold parts of one character all have that character's place.
        """
        counts, found = np.zeros(len(texts), dtype=np.int64), [(np.zeros(0, np.int32),) * 3]
        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                border = BORDER.search(text, start + AT_ONCE) if len(text) > start + AT_ONCE else None
                end = border.start() if border else len(text)
                found.append(self._encode(text[start:end], start))
                counts[i] += len(found[-1][0])
                start = end
        ids, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        return counts, ids, starts, ends

    def _encode(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and characters of a part of a text that begins at character ``start``."""
        ids = self._ids(PIECE.findall(text))
        ends = np.cumsum(self.lengths[ids])
        first, last = ends - self.lengths[ids], ends - 1
        if not text.isascii():  # from bytes to the characters they belong to
            character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
            first, last = character[first], character[last]
        return ids, (first + start).astype(np.int32), (last + start + 1).astype(np.int32)


def runs_of_rows(sizes: np.ndarray, limit: int = AT_ONCE) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` in total, or of one row."""
    totals, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(totals, (totals[first - 1] if first else 0) + limit, side="right")))
        yield first, last
        first = last


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a column of structs ``ids``, ``starts``, ``ends``: a text's tokens and the characters they cover (end exclusive).

    All rows and columns stay; a column named ``into`` is replaced. Null and empty texts have no tokens. Special tokens written in a
    text are encoded as the characters they are.
    """
    kept = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = batch.column(len(kept)).fill_null("")
            for first, last in runs_of_rows(pc.utf8_length(texts).to_numpy()):
                counts, *tokens = encoder(texts[first:last].to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                lists = pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(x)) for x in tokens], ["ids", "starts", "ends"])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], lists], names=[*kept, into])

    schema = docs.select(*kept, F.lit(None).cast("struct<ids: array<int>, starts: array<int>, ends: array<int>>").alias(into)).schema
    return docs.select(*kept, F.col(text).cast("string").alias("encoded text")).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", into: str = "bytes") -> DataFrame:
    """Add a binary column with the bytes that a column of id lists stands for.

    All rows and columns stay; a column named ``into`` is replaced. The bytes of a whole text are its UTF-8 form. Those of a part of its
    tokens can begin or end inside a character; ``readable`` makes text of them. A null list gives no bytes, nor do null ids, special
    tokens and ids that the vocabulary lacks.
    """
    kept = [c for c in tokens.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = token_bytes(vocabulary)
        starts, lengths = np.append(offsets[:-1], 0), np.append(np.diff(offsets), 0)  # the last entry stands for all unknown ids
        for batch in batches:
            out = []
            for row in batch.column(len(kept)):
                parts = []
                values = row.values.fill_null(-1).to_numpy() if row.is_valid else np.zeros(0, np.int64)
                for first in range(0, len(values), AT_ONCE):
                    known = values[first : first + AT_ONCE]
                    known = np.where((known < 0) | (known >= len(lengths)), len(lengths) - 1, known)
                    parts.append(data[np.repeat(starts[known], lengths[known]) + each(lengths[known])].tobytes())
                out.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], names=[*kept, into])

    return tokens.select(*kept, F.col(ids).alias("decoded ids")).mapInArrow(run, tokens.select(*kept).schema.add(into, "binary"))


def readable(data: Column) -> Column:
    """Bytes as text, with U+FFFD for characters of which a part is missing."""
    return F.make_valid_utf8(data.cast("string"))

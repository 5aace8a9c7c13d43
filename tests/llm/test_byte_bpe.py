"""Byte-pair encoding against another library with the same ranks, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def other() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Text made up of awkward characters, and every character of the first planes with and without a space before it."""
    draw = random.Random(1)
    odd = " \t\n\r\x85　\x1c\x1f​\xa0a's1.\xe9東\U0001f600́"
    every = ["".join(f"{chr(c)} {chr(c)}{chr(c)}" for c in range(a, a + 256) if not 0xD800 <= c < 0xE000) for a in range(0, 0x20000, 256)]
    return ["", " ", "<|endoftext|>", "plain words, twice: plain words", *("".join(draw.choices(odd, k=40)) for _ in range(500)), *every]


@pytest.mark.parametrize("at_once", [2_000_000, 50])
def test_tokens_equal_another_library(vocabulary, other, texts, at_once, monkeypatch):
    monkeypatch.setattr(byte_bpe, "AT_ONCE", at_once)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 200)
    counts, ids, starts, ends = byte_bpe.Encoder(vocabulary)(texts)
    at = 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        assert ids[at : at + n].tolist() == other.encode_ordinary(text)
        for token, start, end in zip(ids[at : at + n].tolist(), starts[at : at + n].tolist(), ends[at : at + n].tolist(), strict=True):
            assert other.decode_single_token_bytes(token) in text[start:end].encode()
        at += n


def test_round_trip_keeps_rows_and_columns(spark, vocabulary, texts):
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, *texts[:5], None])], "n int, text string, ids string")
    encoded = byte_bpe.encode(table, vocabulary)
    assert encoded.columns == ["n", "text", "ids", "tokens"]
    decoded = byte_bpe.decode(encoded, vocabulary, ids="tokens.ids").select("n", "text", "ids", "bytes").collect()
    assert len(decoded) == len(texts) + 6
    assert all(bytes(r["bytes"]) == (r["text"] or "").encode() and r["ids"] == "kept" for r in decoded)


def test_split_characters_are_marked_and_come_together(spark, vocabulary):
    text = "a \U0001f9ff b"
    encoded = byte_bpe.encode(spark.createDataFrame([(text,)], "text string"), vocabulary)
    tokens = encoded.first()["tokens"]
    split = [i for i in range(1, len(tokens["ids"])) if tokens["starts"][i] == tokens["starts"][i - 1]]
    assert split
    parts = spark.createDataFrame([(tokens["ids"][: split[0]],), (tokens["ids"],), ([50256, -1, 10**9, None],), (None,)], "ids array<int>")
    shown = [r[0] for r in byte_bpe.decode(parts, vocabulary).select(byte_bpe.readable(F.col("bytes"))).collect()]
    assert shown[0].startswith("a ") and shown[0].endswith("�") and shown[1:] == [text, "", ""]


def test_empty_tables(spark, vocabulary):
    encoded = byte_bpe.encode(spark.createDataFrame([], "text string"), vocabulary)
    assert encoded.isEmpty() and byte_bpe.decode(encoded, vocabulary, ids="tokens.ids").isEmpty()

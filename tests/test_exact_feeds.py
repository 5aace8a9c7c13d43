"""Feed values and files at the edge of what counts as readable; every input here is made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_timestamp_text
from tillroll.functions.money import coerce_amount_text
from tillroll.sources.csv_feed import parse_csv_files
from tillroll.sources.json_feed import json_rows, parse_json_files


def test_amounts_with_newlines_and_huge_exponents(spark):
    wanted = {"12.50": (Decimal("12.50"), False), "12.50\n": (None, False), "1e-99999999": (Decimal("0.00"), False),
              "1e99999999": (None, True), "0e99999999": (Decimal("0.00"), False)}
    amount, overflow = coerce_amount_text(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", amount, overflow).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == wanted


def test_time_with_a_trailing_newline_is_unparseable(spark):
    _, bad = parse_timestamp_text(F.col("t"))
    rows = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "t string").select(bad).collect()
    assert [r[0] for r in rows] == [False, True]


def test_badly_encoded_files_are_unreadable_beside_good_ones(spark):
    csv = spark.createDataFrame([("good", b"a,b\n1,2\n"), ("latin", "a,b\né,2\n".encode("latin-1"))], "file_name string, content binary")
    assert {r["file_name"]: r["readable"] for r in parse_csv_files(csv).collect()} == {"good": True, "latin": False}
    json = spark.createDataFrame([("good", b'[{"a": 1}]'), ("latin", '[{"a": "é"}]'.encode("latin-1")), ("single", b"[{'a': 1}]")],
                                 "file_name string, content binary")
    assert {r["file_name"]: r["readable"] for r in parse_json_files(json).collect()} == {"good": True, "latin": False, "single": False}


def test_a_lone_carriage_return_does_not_end_a_record(spark):
    csv = spark.createDataFrame([("f", b"a,b\r\n1\rx,2\r\n3,4\n")], "file_name string, content binary")
    assert parse_csv_files(csv).first()["record_count"] == 2


def test_only_one_array_of_objects_is_readable(spark):
    wanted = {'[{"a":1}]': True, ' [ {"a":1} , {"b":"q\\"7"} ] \n': True, "[]": True, '[{"a":1}] x': False, '[{"a":1}][{"b":2}]': False,
              '["{\\"a\\":1}"]': False, '[{"a":1}],"b":[1]': False, '[{"a":1}]] [[1]': False, "[1]": False, "[null]": False, '{"a":1}': False,
              '[{"a":1}': False, '[{"a":01}]': False, "": False}
    files = spark.createDataFrame([(text, text.encode()) for text in wanted], "file_name string, content binary")
    assert {r["file_name"]: r["readable"] for r in parse_json_files(files).collect()} == wanted


def test_numbers_keep_their_text(spark):
    body = b'[{"a": 12.50, "b": 1e5, "c": -123456789012345678901234567890.120, "d": "x: 5, \\"6\\" 7.0", "e": true, "f": null}]'
    files = spark.createDataFrame([("f", body)], "file_name string, content binary")
    row = json_rows(parse_json_files(files)).first()
    assert dict(zip(row["keys"], row["values"])) == {"a": "12.50", "b": "1e5", "c": "-123456789012345678901234567890.120",
                                                     "d": 'x: 5, "6" 7.0', "e": "true", "f": None}

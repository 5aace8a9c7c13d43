"""Feed readers on made-up awkward files, against the standard csv and json modules."""

from __future__ import annotations

import datetime as dt

import pytest

import sequential_model as model
from tillroll.operators.validation import file_structure, validate_batches
from tillroll.schemas import LANDING_FILES
from tillroll.sources.csv_feed import csv_records, parse_csv_files
from tillroll.sources.feeds import FolderDrop, ParsedDrop
from tillroll.sources.json_feed import json_rows, parse_json_files
from tillroll.sources.landing import landing_manifest

HEADER = "transaction_id,merchant_id,customer_id,amount,transaction_date,status,payment_method"

# Vendor files invented for the test, one per awkward case.
CSV_FILES = {
    "transactions_short_20240101.csv": f"{HEADER}\nt1,m1,c1,1.00,2024-01-01,completed\n",
    "transactions_quotes_20240102.csv": f'{HEADER}\r\nt2,m1,c1,"1,000",2024-01-01,"multi\nline","card, ""tap"""\r\n',
    "transactions_long_20240103.csv": f"{HEADER}\nt3,m1,c1,1,2024-01-01,completed,card\nt4,m1,c1,1,2024-01-01,x,y,z\n",
    "transactions_header_20240104.csv": f"{HEADER}\n",
    "transactions_empty_20240105.csv": "",
    "transactions_bom_20240106.csv": f"﻿{HEADER}\n\n,m1,NA,n/a,,NULL,\n",
    "transactions_unclosed_20240107.csv": f'{HEADER}\nt5,"m1,c1\n',
    "transactions_inches_20240107.csv": f'{HEADER}\nt6,m1,5" pipe,1,2024-01-01,"x"y,"a ""b"" c\n"\nt7,"",6",1,2024-01-01,x"",z\n',
    "transactions_open_end_20240107.csv": f'{HEADER}\nt8,m1,5" pipe,1,2024-01-01,x,"y""',
    "transactions_leading_empty_20240108.csv": f"{HEADER}\n,m1,c1,1,2024-01-01,completed,card\n",
}
JSON_FILES = {
    "customers_object_20240101.json": '{"customer_id": "c1"}',
    "customers_truncated_20240102.json": '[{"customer_id": "c1"},',
    "customers_empty_20240103.json": "[]",
    "customers_bom_20240104.json": '﻿[{"customer_id": "c1"}]',
    "customers_mixed_20240105.json": '[\r\n {"email": " A@B.C ", "customer_id": "c1", "n": 1.5, "ok": true},\r\n'
                                     ' {"customer_id": null, "country": "gb", "extra": {"k": 1}}\r\n]',
    "customers_scalars_20240106.json": "[1, 2]",
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(name, dt.datetime(2024, 1, 1, i), body.encode("utf-8"))
            for i, (name, body) in enumerate({**CSV_FILES, **JSON_FILES}.items())]
    rows.append(("README.txt", dt.datetime(2024, 1, 2), b"notes"))
    rows.append(("TRANSACTIONS_X.CSV", dt.datetime(2024, 1, 2), HEADER.encode()))
    return spark.createDataFrame(rows, LANDING_FILES)


def test_csv_matches_csv_module(spark, landing):
    files = landing.where("file_name like 'transactions_%'")
    parsed = {r["file_name"]: r for r in parse_csv_files(files).collect()}
    records = {}
    for r in csv_records(parse_csv_files(files)).collect():
        records.setdefault(r["file_name"], []).append((r["record_no"], list(r["fields"])))
    for name, body in CSV_FILES.items():
        want = model.read_csv(body.encode("utf-8"))
        assert parsed[name]["readable"] == (want is not None), name
        if want is not None:
            assert list(parsed[name]["header"]) == want[0]
            assert [f for _, f in sorted(records.get(name, []))] == want[1], name


def test_json_matches_json_module(spark, landing):
    files = landing.where("file_name like 'customers_%'")
    parsed = {r["file_name"]: r for r in parse_json_files(files).collect()}
    rows = {}
    for r in json_rows(parse_json_files(files)).collect():
        rows.setdefault(r["file_name"], []).append((r["element_no"], list(r["values"])))
    for name, body in JSON_FILES.items():
        want = model.read_json(body.encode("utf-8"))
        assert parsed[name]["readable"] == (want is not None), name
        if want is not None:
            assert list(parsed[name]["keys"]) == want[0]
            assert [v for _, v in sorted(rows.get(name, []))] == want[1], name


def test_files_read_where_they_lie_give_the_same_rows(landing, tmp_path):
    for name, body in {**CSV_FILES, **JSON_FILES, "notes.txt": "x"}.items():
        (tmp_path / name).write_bytes(body.encode("utf-8"))
    whole, streamed = ParsedDrop(landing), FolderDrop(landing, str(tmp_path))
    for part in ("csv_records", "json_rows"):
        assert sorted(map(repr, getattr(streamed, part).collect())) == sorted(map(repr, getattr(whole, part).collect()))
    columns = ["file_name", "feed", "readable", "column_count", "row_count", "key_column", "null_keys", "columns"]
    want, found = ({r["file_name"]: r for r in drop.structure.select(*columns).collect()} for drop in (whole, streamed))
    assert {n for n, r in want.items() if r["readable"]} == {n for n, r in found.items() if r["readable"]} and want.keys() == found.keys()
    assert all(found[n] == r for n, r in want.items() if r["readable"])


def test_manifest_and_verdicts(spark, landing):
    manifest = {r["file_name"]: r for r in landing_manifest(landing).collect()}
    assert "README.txt" not in manifest and "TRANSACTIONS_X.CSV" not in manifest
    assert manifest["transactions_empty_20240105.csv"]["byte_size"] == 0
    tx = sorted(n for n in manifest if n.startswith("transactions_"))
    assert [manifest[n]["position"] for n in tx] == list(range(1, len(tx) + 1))
    verdicts = {r["file_name"]: (r["passed"], r["reason"]) for r in validate_batches(file_structure(landing)).collect()}
    assert verdicts["transactions_header_20240104.csv"] == (False, "empty")
    assert verdicts["transactions_short_20240101.csv"] == (True, None)
    assert verdicts["transactions_leading_empty_20240108.csv"] == (False, "null_key")
    assert verdicts["customers_empty_20240103.json"] == (False, "column_count")
    assert "transactions_empty_20240105.csv" not in verdicts
    assert "customers_object_20240101.json" not in verdicts


def test_unknown_contract_name_is_an_error(spark, landing):
    with pytest.raises(ValueError):
        validate_batches(file_structure(landing), {"transactions": "orders"})

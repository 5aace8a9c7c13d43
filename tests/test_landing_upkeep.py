"""Reconciling loads, and archiving files. All vendor files are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans.landing_upkeep import archive_processed_files, reconcile_loads
from tillroll.schemas import LANDING_FILES, LOAD_LOG, TABLES
from tillroll.sources.tables import conform

HEADER = "transaction_id,merchant_id,customer_id,amount,transaction_date,status,payment_method"


def csv(*ids: str) -> bytes:
    return "\n".join([HEADER, *(f"{i},m,,1.00,2024-01-01,completed," for i in ids)]).encode()


def test_reconcile_loads(spark):
    files = {"transactions_match.csv": csv("a", "b"), "transactions_part.csv": csv("a", "x"), "transactions_changed.csv": csv("a", "c"),
             "transactions_unlogged.csv": csv("b"), "transactions_new.csv": csv("y"), "transactions_bad.csv": b"", "notes.txt": b"",
             "customers_k.json": b'[{"customer_id": "k", "email": " e ", "created_at": "2024-01-01"}, {"customer_id": null, "created_at": null}]'}
    landing = spark.createDataFrame([(n, dt.datetime(2024, 1, 1), c) for n, c in files.items()], LANDING_FILES)
    logged = ["transactions_match.csv", "transactions_match.csv", "transactions_part.csv", "transactions_changed.csv", "transactions_bad.csv", "transactions_gone.csv"]
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1), n) for n in logged], LOAD_LOG)
    stored = [(i, "m", None, Decimal(1), dt.datetime(2024, 1, 1), "pending" if i == "c" else "completed") for i in "abc"]
    transactions = conform(spark.createDataFrame(stored, "transaction_id string, merchant_id string, customer_id string, amount decimal(10,2),"
                                                         " transaction_date timestamp_ntz, status string"), TABLES["transactions"])
    customers = conform(spark.createDataFrame([("k", "e", dt.date(2024, 1, 1))], "customer_id string, email string, created_at date"), TABLES["customers"])
    assert {tuple(r) for r in reconcile_loads(landing, log, transactions, customers).collect()} == {
        ("transactions_match.csv", 2, 2, 2, 0, "matches"), ("transactions_part.csv", 1, 2, 1, 0, "rows_missing"),
        ("transactions_changed.csv", 1, 2, 2, 1, "rows_changed"), ("transactions_unlogged.csv", 0, 1, 1, 0, "log_missing"),
        ("transactions_new.csv", 0, 1, 0, 0, "not_loaded"), ("transactions_bad.csv", 1, 0, 0, 0, "rows_missing"),
        ("transactions_gone.csv", 1, 0, 0, 0, "file_gone"), ("customers_k.json", 0, 2, 1, 0, "log_missing")}


def test_logged_files_move_to_the_archive(spark, tmp_path):
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    landing.mkdir()
    archive.mkdir()
    for name, content in {"transactions_a.csv": b"a", "transactions_b.csv": b"", "customers_c.json": b"c", "notes.txt": b"n", "customers_taken.json": b"new"}.items():
        (landing / name).write_bytes(content)
    (archive / "customers_taken.json").write_bytes(b"old")
    (archive / "transactions_earlier.csv").write_bytes(b"earlier")
    names = ["transactions_a.csv", "transactions_b.csv", "notes.txt", "customers_taken.json", "transactions_gone.csv"]
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1), n) for n in names], LOAD_LOG)
    found = {(r["file_name"], r["folder"]): r["byte_size"] for r in archive_processed_files(spark, str(landing), str(archive), log).collect()}
    assert found == {("transactions_a.csv", "archive"): 1, ("transactions_b.csv", "archive"): 0, ("customers_c.json", "landing"): 1,
                     ("customers_taken.json", "landing"): 3, ("customers_taken.json", "archive"): 3}
    assert sorted(p.name for p in landing.iterdir() if not p.name.startswith(".")) == ["customers_c.json", "customers_taken.json", "notes.txt"]
    assert (archive / "customers_taken.json").read_bytes() == b"old"

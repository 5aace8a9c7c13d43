"""Landing folders on disk, warehouse resets and the rules a seed must meet."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.plans.ingest import run_ingest
from tillroll.plans.warehouse import SeedError, seed_tables, table_counts
from tillroll.session import new_work_folder
from tillroll.sources.landing import landing_manifest, read_landing_folder
from tillroll.sources.tables import Warehouse, read_table


def test_read_landing_folder_keeps_zero_byte_files_and_leaves_others_unread(spark):
    folder = tempfile.mkdtemp(prefix="run-landing-")
    # Vendor files made up for the test.
    files = {"transactions_a_20240101.csv": b"transaction_id,merchant_id\nt1,m1\n",
             "transactions_b_20240102.csv": b"",
             "customers_a_20240101.json": b"[]",
             "notes.txt": b"resend pending\n"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    got = {r["file_name"]: bytes(r["content"]) for r in read_landing_folder(spark, folder).collect()}
    assert got == {n: b for n, b in files.items() if n != "notes.txt"}
    manifest = {r["file_name"]: r["byte_size"] for r in landing_manifest(read_landing_folder(spark, folder)).collect()}
    assert manifest == {n: len(b) for n, b in files.items() if n != "notes.txt"}


def test_seed_reset_and_rule_checks(spark, odd):
    names = ("merchants", "customers", "transactions", "refunds")
    seed = {n: read_table(spark, odd, n) for n in names}
    wh = seed_tables(spark, new_work_folder(spark, "test-seed"), seed)
    counts = {r["table_name"]: r["row_count"] for r in table_counts(wh).collect()}
    assert counts["load_log"] == 0
    assert counts["transactions"] == seed["transactions"].count()
    broken = dict(seed, merchants=seed["merchants"].unionByName(seed["merchants"].limit(1)))
    root = new_work_folder(spark, "test-seed-broken")
    with pytest.raises(SeedError):
        seed_tables(spark, root, broken)
    assert not os.path.exists(root.replace("file:", ""))


def test_reset_of_a_warehouse_in_use(spark, odd):
    names = ("merchants", "customers", "transactions", "refunds")
    seed = {n: read_table(spark, odd, n) for n in names}
    root = new_work_folder(spark, "test-reset")
    wh = seed_tables(spark, root, seed)
    before = {r["table_name"]: r["row_count"] for r in table_counts(wh).collect()}
    run_ingest(spark, read_table(spark, odd, "landing_files"), wh)
    loaded = {r["table_name"]: r["row_count"] for r in table_counts(wh).collect()}
    assert loaded["load_log"] > 0 and loaded["transactions"] > before["transactions"]
    assert spark.table("transactions").count() == loaded["transactions"]
    with pytest.raises(SeedError):
        seed_tables(spark, root, dict(seed, merchants=seed["merchants"].unionByName(seed["merchants"].limit(1))))
    assert {r["table_name"]: r["row_count"] for r in table_counts(Warehouse(spark, root)).collect()} == loaded
    again = seed_tables(spark, root, seed | {"merchants": seed["merchants"].drop("status")})
    assert {r["table_name"]: r["row_count"] for r in table_counts(again).collect()} == before
    assert [r[0] for r in again.table("merchants").select("status").distinct().collect()] == ["active"]


def test_missing_landing_folder_holds_no_files(spark):
    assert read_landing_folder(spark, tempfile.mkdtemp(prefix="run-") + "/absent").count() == 0


def test_sanitize_cuts_text_only(spark):
    import datetime as dt

    from tillroll.operators.cleaning import sanitize_text

    df = spark.createDataFrame([("  a long name  ", 12345, dt.date(2024, 1, 2)), (None, None, None)],
                               "name string, number int, day date")
    got = sanitize_text(df, ["name", "number", "day"], 4).collect()
    assert tuple(got[0]) == ("a lo", "12345", "2024-01-02")
    assert tuple(got[1]) == (None, None, None)


def test_reformat_dates_takes_a_pattern(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.dates import iso_date_from_compact

    df = spark.createDataFrame([("05/03/2024",), ("31/02/2024",)], "d string")
    got = [r[0] for r in df.select(iso_date_from_compact(F.col("d"), "dd/MM/yyyy")).collect()]
    assert got == ["2024-03-05", None]


def test_export_to_database_batches_and_groups_files(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tillroll.plans.warehouse import export_to_database

    calls = []

    def record(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, dict(properties or {}), self._df.columns, self._df.rdd.glom().collect()))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record)
    rows = spark.createDataFrame([("f1", "t1"), ("f1", "t2"), ("f2", "t3")], "file_name string, transaction_id string")
    export_to_database(rows, "jdbc:example://warehouse", "transactions")
    url, table, mode, props, columns, partitions = calls[0]
    assert (url, table, mode, props["batchsize"], columns) == (
        "jdbc:example://warehouse", "transactions", "append", "500", ["transaction_id"])
    # Rows of one file are written by one task, so they are committed together.
    holder = {r["transaction_id"]: i for i, part in enumerate(partitions) for r in part}
    assert holder["t1"] == holder["t2"]

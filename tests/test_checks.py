"""Cleaned rows and the key and reference checks, against plain Python over the same files."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import sequential_model as model
from tillroll import jobs
from tillroll.operators import constraints
from tillroll.session import shuffle_partitions


def _clean_transactions(folder):
    """Kept records of transaction files with exactly the contract columns, no bad time, no kept overflow."""
    out = []
    for f in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        name = f["file_name"]
        if not name.startswith("transactions_") or not name.endswith(".csv"):
            continue
        parsed = model.read_csv(f["content"])
        if parsed is None:
            continue
        header, rows = parsed
        if sorted(c or "" for c in header) != sorted(model.TX_COLUMNS):
            continue
        idx = {c: header.index(c) for c in model.TX_COLUMNS}
        kept, bad = [], False
        for no, r in enumerate(rows, start=1):
            ts, unparseable = model.parse_time(r[idx["transaction_date"]])
            amount, overflow = model.coerce(r[idx["amount"]])
            bad |= unparseable
            if r[idx["transaction_id"]] is None or r[idx["merchant_id"]] is None or (amount is None and not overflow):
                continue
            bad |= overflow
            kept.append((name, no, r[idx["transaction_id"]], r[idx["merchant_id"]], r[idx["customer_id"]], amount, ts))
        if not bad:
            out.extend(kept)
    return out


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_clean_rows_and_checks(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = _clean_transactions(folder)
    got = [(r["file_name"], r["record_no"], r["transaction_id"], r["merchant_id"], r["customer_id"], r["amount"],
            r["transaction_date"]) for r in jobs.clean_transactions(spark, folder).collect()]
    assert Counter(got) == Counter(want)

    stored = {r["transaction_id"] for r in pq.read_table(f"{folder}/transactions.parquet",
                                                       columns=["transaction_id"]).to_pylist()}
    per_file = Counter((r[0], r[2]) for r in want)
    expect = {(f, k, "repeated_in_file") for (f, k), n in per_file.items() if n > 1}
    expect |= {(f, k, "already_stored") for (f, k) in per_file if k in stored}
    got_keys = {(r["file_name"], r["key_value"], r["problem"])
                for r in jobs.check_primary_key(spark, folder).collect() if r["feed"] == "transactions"}
    assert got_keys == expect

    merchants = {r["merchant_id"] for r in pq.read_table(f"{folder}/merchants.parquet", columns=["merchant_id"]).to_pylist()}
    customers = {r["customer_id"] for r in pq.read_table(f"{folder}/customers.parquet", columns=["customer_id"]).to_pylist()}
    expect_refs = {(r[0], r[1], "merchant_id", r[3]) for r in want if r[3] is not None and r[3] not in merchants}
    expect_refs |= {(r[0], r[1], "customer_id", r[4]) for r in want if r[4] is not None and r[4] not in customers}
    got_refs = {(r["file_name"], r["row_no"], r["column_name"], r["value"])
                for r in jobs.check_foreign_keys(spark, folder).collect() if r["file_name"].startswith("transactions_")}
    assert got_refs == expect_refs


def test_key_checks_spread_keys_over_all_partitions(spark):
    rows = spark.range(400).selectExpr("'a.csv' file_name", "cast(id % 200 as string) k")
    repeated = constraints.repeated_keys(rows, "k")
    assert repeated.count() == 200 and repeated.rdd.getNumPartitions() == shuffle_partitions(spark)
    stored = constraints.stored_keys(rows, "k", spark.range(150, 900).selectExpr("cast(id as string) k"))
    assert {r["key_value"] for r in stored.collect()} == {str(i) for i in range(150, 200)}

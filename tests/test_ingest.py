"""The ingestion run against a sequential, file-by-file model of the same rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import sequential_model as model
from tillroll import jobs
from tillroll.plans import ingest as I
from tillroll.session import new_work_folder
from tillroll.sources.tables import Warehouse, read_table


def _inputs(folder):
    landing = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    ids = {t: [r[k] for r in pq.read_table(f"{folder}/{t}.parquet", columns=[k]).to_pylist()]
           for t, k in (("merchants", "merchant_id"), ("customers", "customer_id"),
                        ("transactions", "transaction_id"))}
    ledger = {r["file_name"] for r in pq.read_table(f"{folder}/load_log.parquet").to_pylist()}
    return landing, ids, ledger


def _run(spark, folder, options=I.STANDARD, wh=None):
    wh = wh or Warehouse(spark, new_work_folder(spark, "test-warehouse"), base=folder)
    result = I.run_ingest(spark, read_table(spark, folder, "landing_files"), wh, options)
    return wh, result


def _outcomes(result):
    return {r["file_name"]: (r["feed"], r["outcome"], r["rows_loaded"], r["reason"])
            for r in result.outcomes.collect()}


VARIANTS = {
    "standard": (I.STANDARD, {}),
    "customers_first_skip_ledgered": (I.RESUMING, {"customers_first": True, "ledger": True}),
    "header_aliases": (I.WITH_ALIASES, {"aliases": True}),
    "arrival_order": (I.ARRIVAL, {"order": "arrival"}),
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("variant", sorted(VARIANTS))
def test_outcomes_match_sequential_model(spark, request, folder_name, variant):
    folder = request.getfixturevalue(folder_name)
    options, kw = VARIANTS[variant]
    landing, ids, ledger = _inputs(folder)
    if kw.pop("ledger", False):
        kw["ledger"] = ledger
    want, appended = model.ingest(landing, ids["merchants"], ids["customers"], ids["transactions"], **kw)
    _, result = _run(spark, folder, options)
    got = _outcomes(result)
    assert got == want
    tx = sorted((r["transaction_id"], r["merchant_id"], r["customer_id"], r["amount"], r["transaction_date"],
                 r["status"], r["payment_method"], r["currency"]) for r in result.transactions_appended.collect())
    tx_want = sorted((r["transaction_id"], r["merchant_id"], r["customer_id"], r["amount"], r["transaction_date"],
                      r["status"], r["payment_method"], r["currency"]) for r in appended["transactions"])
    assert tx == tx_want
    cu = sorted(tuple(r) for r in result.customers_appended.collect())
    cu_want = sorted(tuple(r[c] for c in model.CU_COLUMNS) for r in appended["customers"])
    assert cu == cu_want


def test_rerun_fails_loaded_files_and_keeps_keys_unique(spark, odd):
    wh, first = _run(spark, odd)
    _, second = _run(spark, odd, wh=wh)
    a, b = _outcomes(first), _outcomes(second)
    for name, (feed, outcome, rows, _) in a.items():
        if outcome == "loaded" and rows > 0:
            assert b[name][1] == "failed"
        if outcome == "skipped":
            assert b[name][1] == "skipped"
    for table, key in (("transactions", "transaction_id"), ("customers", "customer_id")):
        t = wh.table(table)
        assert t.count() == t.select(key).distinct().count()


def test_restart_after_stop_equals_one_run(spark, odd):
    wh = Warehouse(spark, new_work_folder(spark, "test-warehouse"), base=odd)
    landing = read_table(spark, odd, "landing_files")
    first = I.run_ingest(spark, landing, wh, stop_after="judge")
    I.run_ingest(spark, landing, wh, run_id=first.run_id, stop_after="append")
    done = I.run_ingest(spark, landing, wh, run_id=first.run_id)
    again = I.run_ingest(spark, landing, wh, run_id=first.run_id)
    _, single = _run(spark, odd)
    assert _outcomes(done) == _outcomes(single) == _outcomes(again)
    drop = ["created_at"]
    assert sorted(done.transactions_appended.drop(*drop).collect()) == sorted(
        single.transactions_appended.drop(*drop).collect())
    assert wh.table("transactions").count() == (
        spark.read.parquet(f"{odd}/transactions.parquet").count() + single.transactions_appended.count())
    assert wh.table("load_log").count() == spark.read.parquet(f"{odd}/load_log.parquet").count() + sum(
        1 for v in _outcomes(single).values() if v[1] == "loaded")


def test_row_accounting_adds_up(spark, odd):
    for r in jobs.ingest_row_accounting(spark, odd).collect():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_dropped"] + r["rows_rejected"]


def test_totals_and_quarantine_agree(spark, odd):
    totals = jobs.ingest_outcome_totals(spark, odd).first()
    quarantined = jobs.quarantine_report(spark, odd).collect()
    assert totals["files_skipped"] + totals["files_failed"] == len(quarantined)
    assert totals["errors"] == totals["files_failed"]
    assert totals["succeeded"] == (totals["files_failed"] == 0)
    skip = {"column_count", "empty", "null_key"}
    for r in quarantined:
        assert (r["reason"] in skip) == (r["outcome"] == "skipped")


def test_partial_write_of_a_stopped_run_is_never_read(spark, odd):
    wh = Warehouse(spark, new_work_folder(spark, "test-warehouse"), base=odd)
    landing = read_table(spark, odd, "landing_files")
    first = I.run_ingest(spark, landing, wh, stop_after="judge")
    # Leave an attempt folder without a commit marker, as a write stopped half way would.
    partial = f"{wh.appended_path('transactions')}/load_id={first.run_id}.stopped"
    read_table(spark, odd, "transactions").limit(5).write.parquet(partial)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(partial + "/_SUCCESS"), False)
    assert wh.table("transactions").count() == spark.read.parquet(f"{odd}/transactions.parquet").count()
    done = I.run_ingest(spark, landing, wh, run_id=first.run_id)
    t = wh.table("transactions")
    assert t.count() == spark.read.parquet(f"{odd}/transactions.parquet").count() + done.transactions_appended.count()
    assert t.count() == t.select("transaction_id").distinct().count()


def test_stop_while_outcomes_are_written(spark, odd):
    wh = Warehouse(spark, new_work_folder(spark, "test-warehouse"), base=odd)
    # Part of an outcome table without a commit marker, as a stop during its write leaves it.
    left = f"{wh.run_path('r1')}/outcomes/attempt-stopped"
    spark.createDataFrame([("transactions_x.csv", "loaded")], "file_name string, outcome string").write.parquet(left)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(left + "/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).delete(marker, False)
    result = I.run_ingest(spark, read_table(spark, odd, "landing_files"), wh, run_id="r1")
    _, single = _run(spark, odd)
    assert _outcomes(result) == _outcomes(single)


def test_published_names_show_loaded_rows(spark, odd):
    wh = Warehouse(spark, new_work_folder(spark, "test-warehouse"), base=odd)
    result = I.run_ingest(spark, read_table(spark, odd, "landing_files"), wh, publish=True)
    base = spark.read.parquet(f"{odd}/transactions.parquet").count()
    assert spark.table("transactions").count() == base + result.transactions_appended.count()
    assert spark.table("merchant_performance").count() == jobs.ingest_then_report(spark, odd).count()

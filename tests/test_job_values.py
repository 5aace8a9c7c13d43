"""Jobs run over a folder of small tables, against values worked out by hand. All vendor files are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.schemas import LANDING_FILES, LOAD_LOG, TABLES
from tillroll.sources.tables import conform

NAMES = "transaction_id,merchant_id,customer_id,amount,transaction_date,status,payment_method"
FILES = {
    "transactions_good.csv": f"{NAMES}\nn1,m1,,5.00,2024-01-01,completed,card\nn2,m1,,junk,2024-01-01,completed,card\n,m1,,1,2024-01-01,completed,card",
    "transactions_keyed.csv": f"{NAMES}\nn3,m1,,5.00,2024-01-01,completed,card\nn4, ,,1e9,2024-01-01,completed,card\n",
    "transactions_swapped.csv": f"{NAMES.replace('transaction_id,merchant_id', 'merchant_id,transaction_id')}\nm1,n5,,2.00,2024-01-01,completed,\n",
    "transactions_lone.csv": "transaction_id,amount\nn6,1\n",
    "transactions_header.csv": NAMES,
    "transactions_zero.csv": "",
    "customers_two.json": '[{"a": 1}, {"b": null, "a": null}]',
    "customers_none.json": "[]",
    "customers_bad.json": "{",
}


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, d, hour, 59, 59)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    sales = [("t1", "m1", "c", Decimal(10), day(7, 23), "completed"), ("t2", "m1", "c", None, None, "completed"), ("t3", "m2", "c", Decimal(3), day(8), "refunded"),
             ("t4", "m3", "c", Decimal(4), day(8), "pending"), ("t5", "gone", "c", Decimal(5), day(8), "completed"), ("t6", None, "c", Decimal(6), day(8), "completed")]
    refunds = [("r1", "t1", Decimal(1)), ("r2", "t1", None), ("r3", "t3", Decimal(9)), ("r4", "none", Decimal(1)), ("r5", None, Decimal(1))]
    tables = {"merchants": ([("m1", "One", "retail"), ("m2", "Two", None), ("m3", "Three", "saas"), ("m4", "Idle", "saas")],
                            "merchant_id string, merchant_name string, category string"),
              "customers": ([("c",)], "customer_id string"),
              "transactions": (sales, "transaction_id string, merchant_id string, customer_id string, amount decimal(10,2), transaction_date timestamp_ntz, status string"),
              "refunds": (refunds, "refund_id string, transaction_id string, amount decimal(10,2)")}
    for name, (data, columns) in tables.items():
        conform(spark.createDataFrame(data, columns), TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], LOAD_LOG).write.parquet(f"{root}/load_log.parquet")
    files = [(n, dt.datetime(2024, 1, 1), b.encode()) for n, b in FILES.items()]
    spark.createDataFrame(files, LANDING_FILES).write.parquet(f"{root}/landing_files.parquet")
    return root


def found(spark, job, folder: str) -> set[tuple]:
    rows = [tuple(r) for r in job(spark, folder).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_structure_checks(spark, folder):
    assert found(spark, jobs.check_column_count, folder) == {
        *((f"transactions_{n}.csv", 7, True) for n in ("good", "keyed", "swapped", "header")), ("transactions_lone.csv", 2, False),
        ("customers_two.json", 2, False), ("customers_none.json", 0, False)}
    assert found(spark, jobs.check_non_empty, folder) == {
        ("transactions_good.csv", 3, True), ("transactions_keyed.csv", 2, True), ("transactions_swapped.csv", 1, True), ("transactions_lone.csv", 1, True),
        ("transactions_header.csv", 0, False), ("customers_two.json", 2, True), ("customers_none.json", 0, False)}
    assert found(spark, jobs.check_null_key, folder) == {
        ("transactions_good.csv", "transaction_id", 1, False), ("transactions_keyed.csv", "transaction_id", 0, True),
        ("transactions_swapped.csv", "merchant_id", 0, True), ("transactions_lone.csv", "transaction_id", 0, True),
        ("transactions_header.csv", "transaction_id", 0, True), ("customers_two.json", "a", 1, False), ("customers_none.json", None, 0, True)}


def test_incomplete_records(spark, folder):
    assert found(spark, jobs.drop_incomplete, folder) == {
        ("transactions_good.csv", 3, 1, 2), ("transactions_keyed.csv", 2, 2, 0), ("transactions_swapped.csv", 1, 1, 0), ("transactions_header.csv", 0, 0, 0)}


def test_files_are_admitted_whole(spark, folder):
    assert found(spark, jobs.admit_whole_files, folder) == {("transactions_keyed.csv", 0, False, 0), ("transactions_swapped.csv", 1, True, 1)}


def test_joins(spark, folder):
    assert found(spark, jobs.join_merchants, folder) == {("t1", "m1", "One", "retail"), ("t2", "m1", "One", "retail"), ("t3", "m2", "Two", None), ("t4", "m3", "Three", "saas")}
    assert found(spark, jobs.join_refunds, folder) == {
        ("t1", "r1", Decimal(10), Decimal(1)), ("t1", "r2", Decimal(10), None), ("t2", None, None, None), ("t3", "r3", Decimal(3), Decimal(9)),
        ("t4", None, Decimal(4), None), ("t5", None, Decimal(5), None), ("t6", None, Decimal(6), None)}
    assert found(spark, jobs.join_optional_stats, folder) == {
        ("m1", True, Decimal(1), True, None, None), ("m2", True, Decimal(9), False, None, None), ("m3", False, None, False, None, None)}


def test_days_and_weekly_totals(spark, folder):
    assert found(spark, jobs.day_bucket_job, folder) == {
        ("t1", dt.date(2024, 1, 7)), ("t2", None), *((f"t{i}", dt.date(2024, 1, 8)) for i in (3, 4, 5, 6))}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert found(spark, jobs.weekly_totals, folder) == {
        (first, "m1", 2, Decimal(20), Decimal(1)), (None, "m1", 1, None, Decimal(0)), (second, "m2", 1, Decimal(3), Decimal(9)),
        (second, "gone", 1, Decimal(5), Decimal(0)), (second, None, 1, Decimal(6), Decimal(0))}


def test_latest_rows_of_the_weekly_report(spark, folder):
    rows = jobs.latest_weekly_top20(spark, folder).collect()
    assert [(r["position"], r["week"], r["merchant_name"], r["net_amount"]) for r in sorted(rows)] == [
        (1, None, "One", None), (2, dt.date(2024, 1, 8), "Two", Decimal(-6)), (3, dt.date(2024, 1, 1), "One", Decimal(19))]

"""Tables stored by day: every row kept, reports unchanged, other days unread, refunds joined in place."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows
from tillroll.plans import compaction, reports
from tillroll.plans.warehouse import seed_tables
from tillroll.schemas import TABLES
from tillroll.session import new_work_folder
from tillroll.sources.tables import Warehouse, conform, read_by_day


def at(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, 12)


@pytest.fixture(scope="module")
def seed(spark):
    merchants = [(f"m{i}", f"Shop {i:02d}") for i in range(4)]
    sales = [(f"t{i}", f"m{i % 4}", f"c{i % 7}", Decimal(i), at(1 + i % 28, 1 + i % 3), "completed") for i in range(200)]
    sales += [("undated", "m1", None, Decimal(5), None, "completed"), ("failed", "m1", None, None, at(30, 3), "failed")]
    refunds = [("r1", "t3", Decimal(1), at(9, 9)), ("r2", "t3", Decimal(2), None), ("r3", "undated", Decimal(4), at(1)), ("r4", None, Decimal(8), at(1)),
               ("r5", "t199", None, at(1))]
    tables = {"merchants": spark.createDataFrame(merchants, "merchant_id string, merchant_name string"),
              "customers": spark.createDataFrame([(f"c{i}",) for i in range(7)], "customer_id string"),
              "transactions": spark.createDataFrame(sales, "transaction_id string, merchant_id string, customer_id string, amount decimal(10,2),"
                                                           " transaction_date timestamp_ntz, status string"),
              "refunds": spark.createDataFrame(refunds, "refund_id string, transaction_id string, amount decimal(10,2), refund_date timestamp_ntz")}
    return {name: conform(table, TABLES[name]) for name, table in tables.items()}


@pytest.fixture(scope="module")
def compacted(spark, seed) -> Warehouse:
    wh = seed_tables(spark, new_work_folder(spark, "warehouse"), seed)
    late = conform(spark.createDataFrame([("late", "m2", at(2))], "transaction_id string, merchant_id string, transaction_date timestamp_ntz"), TABLES["transactions"])
    wh.append("transactions", late, "load")
    return compaction.compact(wh, buckets=3)


def test_every_row_is_stored_once_under_its_day(spark, seed, compacted):
    assert compacted.table("transactions").count() == 203
    assert_same(rows(compacted.table("refunds")), rows(seed["refunds"]))
    found = {r["day"]: tuple(r)[1:] for r in compaction.day_totals(compacted).collect()}
    assert found[None] == (1, Decimal("5.00"), 2, Decimal("12.00"))
    assert found[at(4).date()] == (3, Decimal("261.00"), 2, Decimal("3.00"))  # t3, t87 and t171
    assert found[at(30, 3).date()] == (1, Decimal("0.00"), 0, Decimal("0.00"))
    again = compaction.compact(compacted)
    assert_same(rows(compaction.day_totals(again)), [(d, *v) for d, v in rows_by_day(found)])


def rows_by_day(found):
    return [(day, tuple(v.normalize() if isinstance(v, Decimal) else v for v in values)) for day, values in found.items()]


def test_reports_stay_the_same(seed, compacted):
    t, m, r = seed["transactions"], seed["merchants"], seed["refunds"]
    late = compacted.table("transactions").where("transaction_id = 'late'")
    for report in (reports.weekly_merchant_report, reports.merchant_performance, reports.latest_weekly_top20):
        want = report(t.unionByName(late), m, r)
        assert_same(rows(report(compacted.table("transactions"), compacted.table("merchants"), compacted.table("refunds"))), rows(want))


def test_latest_rows_leave_older_days_unread(seed, compacted):
    top = reports.latest_weekly_top20(compacted.by_day("transactions"), compacted.table("merchants"), compacted.by_day("refunds"), n=6)
    assert_same(rows(top), rows(reports.latest_weekly_top20(seed["transactions"], seed["merchants"], seed["refunds"], n=6)))
    plan = top._jdf.queryExecution().executedPlan().toString()
    limits = re.findall(r"PartitionFilters: \[[^\]]*day#\d+ >= ([0-9-]+)", plan)
    assert len(limits) >= 2 and min(limits) >= "2024-03-18"


def test_sales_meet_their_refunds_without_a_shuffle(spark, compacted):
    t, m, r = (compacted.table(n) for n in ("transactions", "merchants", "refunds"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = reports.weekly_merchant_report(t, m, r)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin [transaction_id" in plan and "hashpartitioning(transaction_id" not in plan


def test_another_session_finds_the_days(spark, compacted):
    other = spark.newSession()
    for name in ("transactions", "refunds"):
        for table in spark.catalog.listTables():
            if table.name.startswith(f"{name}_by_day"):
                spark.sql(f"DROP TABLE {table.name}")
    found = read_by_day(other, compacted.base, "transactions")
    assert found.count() == 203 and found.where(F.col("day") == at(4).date()).count() == 3


def test_a_compaction_that_stops_part_way_has_no_effect(spark, seed):
    wh = seed_tables(spark, new_work_folder(spark, "warehouse"), seed)
    base = wh.next_reset()
    wh.table("merchants").write.parquet(f"{base}/merchants.parquet")
    assert Warehouse(spark, wh.folder).root == wh.root
    assert compaction.compact(wh).table("transactions").count() == 202


def test_empty_tables(spark, seed):
    wh = seed_tables(spark, new_work_folder(spark, "warehouse"), {n: t.limit(0) for n, t in seed.items()})
    assert compaction.day_totals(compaction.compact(wh)).isEmpty()

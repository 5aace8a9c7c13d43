"""Weekly and per-merchant refund figures on small sales made up for the test; the expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.metrics import currency_exposure, merchant_refund_totals, weekly_paired_totals
from tillroll.sources.tables import read_table

MONDAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 8)


@pytest.fixture(scope="module")
def tables(spark):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day, 12)

    sales = spark.createDataFrame([
        ("t1", "m1", "c1", D("10.00"), at(1), "completed"),  # no refund
        ("t2", "m1", "c1", D("20.00"), at(2), "refunded"),  # one refund
        ("t3", "m1", "c2", D("5.00"), at(7), "completed"),  # three refunds, one without amount
        ("t4", "m1", "c3", None, at(8), "completed"),  # no amount, one refund
        ("t5", None, "c4", D("7.00"), at(8), "completed"),  # no merchant, two refunds without amounts
        ("t6", "m2", None, D("1.00"), None, "refunded"),  # no date, no refund
        ("t7", "m2", "c5", D("99.00"), at(1), "failed"),  # not a sale
        (None, "m3", "c6", D("3.00"), at(1), "completed"),  # no id, so no refunds
    ], "transaction_id string, merchant_id string, customer_id string, amount decimal(10,2), transaction_date timestamp_ntz, status string")
    refunds = spark.createDataFrame([
        ("r1", "t2", D("20.00")), ("r2", "t3", D("1.00")), ("r3", "t3", D("2.00")), ("r4", "t3", None), ("r5", "t4", D("4.00")),
        ("r6", "t5", None), ("r7", "t5", None), ("r8", "t7", D("99.00")), ("r9", None, D("50.00")), ("r10", "gone", D("8.00")),
    ], "refund_id string, transaction_id string, amount decimal(10,2)")
    return sales, refunds


def _rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_weekly_totals_count_a_sale_once_for_each_refund(tables):
    assert _rows(weekly_paired_totals(*tables)) == {
        (MONDAY, "m1", 5, D("45.00"), D("23.00"), 2), (NEXT, "m1", 1, None, D("4.00"), 1), (NEXT, None, 2, D("14.00"), D("0.00"), 1),
        (None, "m2", 1, D("1.00"), D("0.00"), 0), (MONDAY, "m3", 1, D("3.00"), D("0.00"), 1)}


def test_corrected_weekly_totals_count_a_sale_once(tables):
    assert _rows(weekly_paired_totals(*tables, count_each_refund=False)) == {
        (MONDAY, "m1", 3, D("35.00"), D("23.00"), 2), (NEXT, "m1", 1, None, D("4.00"), 1), (NEXT, None, 1, D("7.00"), D("0.00"), 1),
        (None, "m2", 1, D("1.00"), D("0.00"), 0), (MONDAY, "m3", 1, D("3.00"), D("0.00"), 1)}


def test_merchant_refund_totals(tables):
    assert _rows(merchant_refund_totals(*tables)) == {
        ("m1", 5, D("27.00")), (None, 2, D("0.00")), ("m2", 0, D("0.00")), ("m3", 0, D("0.00"))}


def test_currency_exposure(spark, tables):
    sales, refunds = tables
    stored = sales.withColumn("currency", F.when(F.col("transaction_id") == "t3", "EUR").when(F.col("transaction_id") != "t4", "GBP"))
    merchants = spark.createDataFrame([("m1",), ("m2",)], "merchant_id string")
    assert _rows(currency_exposure(stored, merchants, refunds)) == {
        (MONDAY, "m1", "GBP", 2, D("30.00"), D("20.00"), D("10.00")), (MONDAY, "m1", "EUR", 1, D("5.00"), D("3.00"), D("2.00")),
        (NEXT, "m1", None, 1, None, D("4.00"), None), (None, "m2", "GBP", 1, D("1.00"), D("0.00"), D("1.00"))}


def test_currency_exposure_covers_loaded_files(spark, odd):
    before = currency_exposure(*(read_table(spark, odd, n) for n in ("transactions", "merchants", "refunds")))
    after = jobs.currency_exposure(spark, odd)
    count = F.sum("transaction_count")
    assert after.agg(count).first()[0] > before.agg(count).first()[0]


@pytest.mark.parametrize("totals", [weekly_paired_totals, merchant_refund_totals])
def test_only_refunded_sales_meet_refunds(tables, totals):
    plan = totals(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Outer" not in plan

"""Further reports on a few sales worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same, norm, rows
from tillroll.plans import analysis, reports
from tillroll.schemas import TABLES
from tillroll.sources.tables import conform


def at(month: int, day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def want(*values) -> list[tuple]:
    return [tuple(norm(Decimal(v)) if isinstance(v, str) and v.replace(".", "").replace("-", "").isdigit() else v for v in row) for row in values]


@pytest.fixture(scope="module")
def tables(spark):
    merchants = [("m1", "Shop", "retail", "GB"), ("m2", "Bar", None, "GB"), ("idle", "Idle", "saas", "FR")]
    sales = [("s1", "m1", "a", "100", "GBP", at(1, 1), "completed", "card"), ("s2", "m1", "a", "50", "GBP", at(1, 9), "refunded", "card"),
             ("s3", "m1", "b", None, "GBP", at(1, 10), "completed", "wallet"), ("s4", "m1", "b", "7", "EUR", None, "completed", None),
             ("s5", "m2", "a", "30", "GBP", at(3, 5, 9), "failed", "card"), ("s6", "m2", "a", "30", "GBP", at(3, 6, 9), "completed", "card"),
             ("s7", "m2", "a", "31", "GBP", at(3, 5, 8, 59), "failed", "card"), ("s8", "m2", None, "5", "GBP", at(3, 5), "failed", "card"),
             ("s9", "m2", None, "5", "GBP", at(3, 5, 13), "completed", "card"), ("s10", "m2", "a", None, "GBP", at(3, 6, 9), "failed", "card"),
             ("s11", "gone", "a", "9", "GBP", at(1, 1), "completed", "card"), ("s12", "m1", "c", "9", "GBP", at(1, 1), None, "card")]
    refunds = [("r1", "s1", "10", at(2, 1)), ("r2", "s1", "20", None), ("r3", "s4", "8", at(1, 31)), ("r4", "s8", "1", at(3, 9)), ("r5", None, "1", at(3, 9)),
               ("r6", "s3", None, at(1, 30))]

    def table(name: str, data: list[tuple], columns: str):
        return conform(spark.createDataFrame(data, columns), TABLES[name])

    return {"merchants": table("merchants", merchants, "merchant_id string, merchant_name string, category string, country string"),
            "transactions": table("transactions", sales, "transaction_id string, merchant_id string, customer_id string, amount string, currency string,"
                                                         " transaction_date timestamp_ntz, status string, payment_method string"),
            "refunds": table("refunds", refunds, "refund_id string, transaction_id string, amount string, refund_date timestamp_ntz")}


def test_sales_breakdown(tables):
    found = {tuple(r)[:6]: tuple(norm(v) for v in tuple(r)[6:]) for r in analysis.sales_breakdown(tables["transactions"], tables["merchants"]).collect()}
    assert len(found) == 4 + 4 + 2 + 3 + 1 + 2 + 3 + 1
    assert found[None, None, None, True, True, True] == (11, 5, norm(Decimal("45.45")), norm(Decimal("142")), 3)
    assert found["GB", None, "card", False, False, False] == (6, 2, norm(Decimal("33.33")), norm(Decimal("35")), 1)
    assert found["GB", None, "card", False, True, False] == (9, 3, norm(Decimal("33.33")), norm(Decimal("135")), 2)
    assert found["GB", "retail", None, False, False, False] == (1, 1, norm(Decimal("100")), norm(Decimal("7")), 1)
    assert found["GB", "retail", None, False, False, True] == (5, 3, norm(Decimal("60")), norm(Decimal("107")), 3)


def test_sales_breakdown_holds_no_set_of_customers(tables, capsys):
    analysis.sales_breakdown(tables["transactions"], tables["merchants"]).explain()
    plan = capsys.readouterr().out
    # The subtotals are grouped by their own columns only, so that a task holds no more than their rows.
    assert "Expand" in plan and "customer_id" not in plan[:plan.index("Expand")]


def test_merchant_statements(tables):
    found = rows(analysis.merchant_statements(tables["transactions"], tables["merchants"], tables["refunds"]))
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert_same(found, want(
        ("m1", "GBP", jan, "0", "150", "0", "150"), ("m1", "GBP", feb, "150", "0", "10", "140"), ("m1", "GBP", None, "140", "0", "20", "120"),
        ("m1", "EUR", jan, "0", "0", "8", "-8"), ("m1", "EUR", None, "-8", "7", "0", "-1"), ("m2", "GBP", mar, "0", "35", "0", "35")))


def test_customer_retention(spark, tables):
    assert_same(rows(analysis.customer_retention(tables["transactions"])), want(
        ("m1", dt.date(2024, 1, 1), 0, 1, 1, "100"), ("m1", dt.date(2024, 1, 1), 1, 1, 1, "100"), ("m1", dt.date(2024, 1, 8), 0, 1, 1, "100"),
        ("m2", dt.date(2024, 3, 4), 0, 1, 1, "100"), ("gone", dt.date(2024, 1, 1), 0, 1, 1, "100")))
    bought = [("m", c, at(1, d), "completed") for c, d in (("a", 1), ("a", 7), ("b", 2), ("c", 3), ("a", 22), ("a", 23), ("b", 28), ("d", 22))]
    more = spark.createDataFrame(bought, "merchant_id string, customer_id string, transaction_date timestamp_ntz, status string")
    assert_same(rows(analysis.customer_retention(more)), want(
        ("m", dt.date(2024, 1, 1), 0, 3, 3, "100"), ("m", dt.date(2024, 1, 1), 3, 3, 2, "66.67"), ("m", dt.date(2024, 1, 22), 0, 1, 1, "100")))


def test_recovered_payments(tables):
    # s5 is followed after exactly a day, s7 a minute too late, s10 at the same moment only; s8 names no customer.
    assert_same(rows(analysis.recovered_payments(tables["transactions"], tables["merchants"])), want(("m2", 4, 1, "25", "66", "36")))


def test_reports_reconcile(tables):
    t, m, r = tables["transactions"], tables["merchants"], tables["refunds"]
    found = {row["merchant_id"]: row for row in analysis.reconcile_reports(t, m, r).collect()}
    assert {k: tuple(map(norm, tuple(v)[1:])) for k, v in found.items()} == {
        "m1": tuple(norm(Decimal(v)) for v in ("219", "69", "50", "100")), "m2": tuple(norm(Decimal(v)) for v in ("35", "35", "0", "0"))}
    weekly = {}
    for row in reports.weekly_merchant_report(t, m, r).collect():
        weekly[row["merchant_id"]] = weekly.get(row["merchant_id"], 0) + (row["gross_amount"] or 0) - row["total_refunds"]
    assert weekly == {k: v["weekly_net_amount"] for k, v in found.items()}
    card = {row["merchant_id"]: row["net_amount"] for row in reports.merchant_performance(t, m, r).collect()}
    assert card == {k: v["scorecard_net_amount"] for k, v in found.items()}


def test_report_revisions(spark, tables):
    t, m, r = tables["transactions"], tables["merchants"], tables["refunds"]
    new = conform(spark.createDataFrame([("n1", "m1", "z", "1", None, "completed"), ("n2", "m2", "z", "2", at(1, 1), "completed"),
                                         ("n3", "m2", "z", "2", at(3, 5), "failed")],
                                        "transaction_id string, merchant_id string, customer_id string, amount string, transaction_date timestamp_ntz, status string"),
                  TABLES["transactions"])
    found = analysis.report_revisions(reports.weekly_merchant_report(t, m, r), reports.weekly_merchant_report(t.unionByName(new), m, r))
    assert_same(rows(found), want(
        (None, "m1", "revised", 1, 2, "7", "8", "8", "8", "-1", "0", 1, 2),
        (dt.date(2024, 1, 1), "m2", "new", None, 1, None, "2", None, "0", None, "2", None, 1)))


def test_empty_tables(tables):
    t, m, r = (tables[n].limit(0) for n in ("transactions", "merchants", "refunds"))
    for found in (analysis.sales_breakdown(t, m), analysis.merchant_statements(t, m, r), analysis.customer_retention(t),
                  analysis.recovered_payments(t, m), analysis.reconcile_reports(t, m, r)):
        assert found.isEmpty()

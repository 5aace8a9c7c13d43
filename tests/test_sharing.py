"""The shared copy: stand-ins for customers, no contact data, the same reports."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from compare import assert_same, rows
from tillroll.plans import reports, sharing
from tillroll.schemas import TABLES
from tillroll.session import new_work_folder
from tillroll.sources.tables import conform

SECRET = "made up for this test"


@pytest.fixture(scope="module")
def tables(spark):
    # All people and sales here are made up for the test.
    data = {"merchants": ([("m1", "Shop")], "merchant_id string, merchant_name string"),
            "customers": ([("a", "a@example.com", "Ann", "Lee", "GB"), ("A", None, None, None, None)],
                          "customer_id string, email string, first_name string, last_name string, country string"),
            "transactions": ([("s1", "m1", "a", "10", "completed"), ("s2", "m1", "A", "5", "refunded"), ("s3", "m1", None, "5", "completed"),
                              ("s4", "m1", "é gone", "1", "completed"), ("s5", "m1", "a", None, "pending"), ("s6", "m1", "", "2", "completed")],
                             "transaction_id string, merchant_id string, customer_id string, amount string, status string"),
            "refunds": ([("r1", "s2", "5")], "refund_id string, transaction_id string, amount string")}
    return {name: conform(spark.createDataFrame(*given), TABLES[name]) for name, given in data.items()}


def stand_in(customer: str | None) -> str | None:
    key = hashlib.sha256(SECRET.encode()).digest()
    return None if customer is None else hmac.new(key, customer.encode(), "sha256").hexdigest()[:36]


def test_copy_hides_customers_and_keeps_reports(spark, tables):
    copy = sharing.share_copy(spark, tables, new_work_folder(spark, "copy"), SECRET)
    for name in ("merchants", "refunds"):
        assert_same(rows(copy[name]), rows(tables[name]))
    assert {tuple(r) for r in copy["customers"].select("customer_id", "email", "first_name", "last_name", "country").collect()} == {
        (stand_in("a"), None, None, None, "GB"), (stand_in("A"), None, None, None, None)}
    assert {r["transaction_id"]: r["customer_id"] for r in copy["transactions"].collect()} == {
        r["transaction_id"]: stand_in(r["customer_id"]) for r in tables["transactions"].collect()}
    assert_same(rows(copy["transactions"].drop("customer_id")), rows(tables["transactions"].drop("customer_id")))
    for report in (reports.weekly_merchant_report, reports.merchant_performance):
        of = [report(t["transactions"], t["merchants"], t["refunds"]) for t in (copy, tables)]
        assert_same(rows(of[0]), rows(of[1]))
    assert_same(rows(reports.daily_summary(copy["transactions"])), rows(reports.daily_summary(tables["transactions"])))


def test_copy_needs_a_secret(spark, tables):
    with pytest.raises(ValueError, match="secret"):
        sharing.share_copy(spark, tables, new_work_folder(spark, "copy"), "")

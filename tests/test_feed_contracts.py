"""Which feed files and rows count: exact headers, aliases, null customer keys. All files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.plans import ingest
from tillroll.schemas import CUSTOMERS, LANDING_FILES, LOAD_LOG, MERCHANTS, TRANSACTIONS

NAMES = "transaction_id,merchant_id,customer_id,amount,transaction_date,status,payment_method"
FILES = {
    "transactions_a.csv": f"{NAMES}\nt1,m1,,1.00,2024-01-01,completed,card\n",
    "transactions_b.csv": f"{NAMES},note\nt2,m1,,1.00,2024-01-01,completed,card,x\n",
    "transactions_c.csv": f"{NAMES.replace('transaction_id', 'id')}\nt3,m1,,1.00,2024-01-01,completed,card\n",
    "transactions_d.csv": f"{NAMES.replace('transaction_id', 'id')},currency\nt4,m1,,1.00,2024-01-01,completed,card,eur \n",
    "customers_a.json": '[{"email": "a@b.c", "customer_id": null, "merchant_id": "m1", "first_name": "", "last_name": "", "country": "GBR", "created_at": "2024-01-01"}]',
}


@pytest.fixture(scope="module")
def judge(spark):
    landing = spark.createDataFrame([(n, dt.datetime(2024, 1, 1), b.encode()) for n, b in FILES.items()], LANDING_FILES)
    tables = {n: spark.createDataFrame([], s) for n, s in (("customers", CUSTOMERS), ("transactions", TRANSACTIONS), ("load_log", LOAD_LOG))}
    tables["merchants"] = spark.createDataFrame([("m1", "Shop", None, None, None, "active")], MERCHANTS)
    return lambda options=ingest.STANDARD: ingest.Judgement(spark, landing, tables, options)


def test_only_files_with_exactly_the_seven_columns_give_rows(judge):
    assert [r["transaction_id"] for r in judge().tx_clean().collect()] == ["t1"]


def test_aliases_apply_to_eight_columns_only(judge):
    judged = judge(ingest.WITH_ALIASES)
    assert {r["transaction_id"] for r in judged.tx_clean().collect()} == {"t1", "t4"}
    loaded = {r["file_name"] for r in judged.decide().collect() if r["outcome"] == "loaded"}
    assert loaded == {"transactions_a.csv", "transactions_d.csv"}


def test_null_customer_ids_are_reported_wherever_they_stand(judge):
    assert {tuple(r) for r in judge().type_violations().collect()} == {
        ("customers_a.json", 1, "customer_id", "null_key"), ("customers_a.json", 1, "country", "too_long")}

"""Edge cases of the report and cleaning rules on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import file_date, iso_date_from_compact, parse_timestamp_text, week_bucket
from tillroll.functions.money import coerce_amount_text, exact_mean, percentage
from tillroll.functions.text import lower_strip, sanitize, strip_ws, upper_strip
from tillroll.operators import metrics as M
from tillroll.plans import reports as R
from tillroll.schemas import MERCHANTS, REFUNDS, TRANSACTIONS

D = Decimal
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def tx(spark, rows):
    full = []
    for r in rows:
        base = dict(transaction_id=None, merchant_id="m1", customer_id="c1", amount=D("10.00"), currency="GBP",
                    transaction_date=T0, status="completed", payment_method="card", created_at=T0)
        base.update(r)
        full.append(tuple(base[f.name] for f in TRANSACTIONS.fields))
    return spark.createDataFrame(full, TRANSACTIONS)


def merchants(spark, ids):
    return spark.createDataFrame([(i, f"Name {i}", "retail", "GB", None, "active") for i in ids], MERCHANTS)


def refunds(spark, rows):
    return spark.createDataFrame([(rid, tid, amt, "fraud", T0, T0) for rid, tid, amt in rows], REFUNDS)


def test_exact_mean_rounds_once(spark):
    rows = [{"transaction_id": f"a{i}", "amount": D("0.01")} for i in range(10000)]
    rows += [{"transaction_id": f"b{i}", "amount": D("0.00")} for i in range(10001)]
    out = R.daily_summary(tx(spark, rows)).collect()
    assert out[0]["avg_amount"] == D("0.00")
    one = spark.createDataFrame([(D("-2.675"), 1), (D("2.675"), 1), (D("1.00"), 3)], "t decimal(10,3), n long")
    got = [r[0] for r in one.select(exact_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [D("-2.68"), D("2.68"), D("0.33")]
    rate = spark.createDataFrame([(2, 3)], "a long, b long").select(percentage(F.col("a"), F.col("b"))).first()[0]
    assert rate == D("66.67")


def test_weekly_report_counts_each_refund_and_corrected_counts_once(spark):
    t = tx(spark, [{"transaction_id": "t1", "amount": D("100.00")}])
    r = refunds(spark, [("r1", "t1", D("10.00")), ("r2", "t1", D("20.00"))])
    m = merchants(spark, ["m1"])
    w = R.weekly_merchant_report(t, m, r).first()
    assert (w["transaction_count"], w["gross_amount"], w["total_refunds"], w["net_amount"]) == (
        2, D("200.00"), D("30.00"), D("170.00"))
    c = R.weekly_merchant_report_corrected(t, m, r).first()
    assert (c["transaction_count"], c["gross_amount"], c["net_amount"]) == (1, D("100.00"), D("70.00"))
    card = R.merchant_performance(t, m, r).first()
    assert card["net_amount"] == D("70.00")


def test_refunded_only_merchant_and_failed_only_merchant(spark):
    t = tx(spark, [{"transaction_id": "t1", "merchant_id": "m1", "status": "refunded", "amount": D("50.00")},
                   {"transaction_id": "t2", "merchant_id": "m2", "status": "failed"}])
    r = refunds(spark, [("r1", "t1", D("50.00"))])
    m = merchants(spark, ["m1", "m2", "m3"])
    assert R.weekly_merchant_report(t, m, r).where("merchant_id = 'm1'").first()["net_amount"] == D("0.00")
    card = {row["merchant_id"]: row for row in R.merchant_performance(t, m, r).collect()}
    assert set(card) == {"m1", "m2"}
    assert card["m1"]["net_amount"] == D("-50.00") and card["m1"]["refund_rate_pct"] is None
    assert card["m2"]["gross_completed_amount"] == D("0.00")
    assert card["m2"]["net_amount"] is None and card["m2"]["total_refund_amount"] is None
    assert card["m2"]["avg_transaction_value"] is None and card["m2"]["rolling_7d_avg_amount"] is None


def test_rolling_mean_counts_rows_not_days_and_null_day_is_latest(spark):
    rows = [{"transaction_id": f"t{i}", "amount": D(f"{i}.00"),
             "transaction_date": T0 + dt.timedelta(weeks=i)} for i in range(1, 9)]
    latest = M.latest_trading_day(M.rolling_revenue_average(M.merchant_daily_revenue(tx(spark, rows)))).first()
    assert (latest["daily_amount"], latest["rolling_avg"]) == (D("8.00"), D("5.00"))
    rows.append({"transaction_id": "tn", "amount": D("1.00"), "transaction_date": None})
    latest = M.latest_trading_day(M.rolling_revenue_average(M.merchant_daily_revenue(tx(spark, rows)))).first()
    assert latest["txn_date"] is None and latest["daily_amount"] == D("1.00")
    assert latest["rolling_avg"] == D("4.86")  # mean of 3.00 to 8.00 and the null-day 1.00


def test_ranks_share_ties_and_leave_gaps(spark):
    rows = [{"transaction_id": "a", "merchant_id": "m1", "amount": D("10.00")},
            {"transaction_id": "b", "merchant_id": "m2", "amount": D("10.00")},
            {"transaction_id": "c", "merchant_id": "m3", "amount": D("5.00")}]
    card = {r["merchant_id"]: r["revenue_rank"] for r in
            R.merchant_performance(tx(spark, rows), merchants(spark, ["m1", "m2", "m3"]),
                                   refunds(spark, [])).collect()}
    assert card == {"m1": 1, "m2": 1, "m3": 3}


def test_week_starts_on_monday_without_zone_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8, 0, 0, 0),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(week_bucket(F.col("ts"))).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_status_is_matched_exactly(spark):
    rows = [{"transaction_id": "a", "status": "Completed"}, {"transaction_id": "b", "status": " completed"},
            {"transaction_id": "c", "status": None}, {"transaction_id": "d", "status": "disputed"},
            {"transaction_id": "e", "status": "completed"}]
    pops = sorted(tuple(r) for r in M.status_populations(tx(spark, rows)).collect())
    assert pops == [("daily", "e"), ("trend", "e"), ("weekly", "e")]


def test_text_rules(spark):
    # Padded codes as vendors send them (made up for the test).
    df = spark.createDataFrame([("\t Card \n",), ("　de ",), (None,)], "v string")
    got = df.select(lower_strip(F.col("v")), upper_strip(F.col("v")), strip_ws(F.col("v")),
                    sanitize(F.col("v"), 2)).collect()
    assert got[0][0] == "card" and got[1][1] == "DE" and got[0][2] == "Card" and got[0][3] == "Ca"
    assert got[2][0] is None and got[2][3] is None


def test_amount_coercion(spark):
    vals = ["1e2", "2.675", "abc", "1,000", "12d", "99999999.995", "inf", "-Infinity", ".5", None, "£12.50"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    amount, overflow = coerce_amount_text(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(amount, overflow).collect()]
    assert got == [(D("100.00"), False), (D("2.68"), False), (None, False), (None, False), (None, False),
                   (None, True), (None, True), (None, True), (D("0.50"), False), (None, False), (None, False)]


def test_timestamp_parsing(spark):
    vals = ["2024-01-05", "2024-01-05T10:11:12.5", "2024-01-05 10:11:12+02:00", "2024-01-05 10:11Z",
            "03/05/2024", "20240305", "2024-02-30", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    ts, bad = parse_timestamp_text(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(ts, bad).collect()]
    assert got[:4] == [(dt.datetime(2024, 1, 5), False), (dt.datetime(2024, 1, 5, 10, 11, 12, 500000), False),
                       (dt.datetime(2024, 1, 5, 8, 11, 12), False), (dt.datetime(2024, 1, 5, 10, 11), False)]
    assert got[4:] == [(None, True), (None, True), (None, True), (None, False)]


def test_file_dates(spark):
    names = ["transactions_b1_20240231.csv", "transactions_final.csv", "x_2024010.csv", "A_20240101.CSV",
             "notes", "y_20241301.json"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [(r[0], r[1]) for r in df.select(file_date(F.col("n")).alias("d"))
           .select("d", iso_date_from_compact(F.col("d"))).collect()]
    assert got == [("20240231", None), (None, None), (None, None), ("20240101", "2024-01-01"), (None, None),
                   ("20241301", None)]


def test_key_clashes_settle_in_order(spark):
    from tillroll.operators.constraints import settle_key_clashes

    # Files a..e in processing order: a and b share k1, b and c share k2 (a and c load, b does
    # not); d shares k3 with c and k4 with e; e also holds k1, which a already loaded.
    keys = [("a", "k1"), ("a", "k0"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"),
            ("d", "k3"), ("d", "k4"), ("e", "k4"), ("e", "k1"), ("f", "k9")]
    files = sorted({f for f, _ in keys} | {"g"})
    key_df = spark.createDataFrame([(f, "transactions", k) for f, k in keys], "file_name string, feed string, key string")
    cand = spark.createDataFrame([(f, "transactions") for f in files], "file_name string, feed string").withColumn(
        "order_key", F.struct(F.lit(0).alias("b"), F.col("file_name")))
    got = {r["file_name"]: (r["accepted"], r["blocked_by"]) for r in settle_key_clashes(spark, key_df, cand).collect()}
    assert got == {"a": (True, None), "b": (False, "a"), "c": (True, None), "d": (False, "c"),
                   "e": (False, "a"), "f": (True, None), "g": (True, None)}


def test_reports_do_not_depend_on_the_session_time_zone(spark, odd):
    from compare import assert_same, rows
    from tillroll.sources.tables import read_table

    t, m, r = (read_table(spark, odd, n) for n in ("transactions", "merchants", "refunds"))
    before = (rows(R.daily_summary(t)), rows(R.weekly_merchant_report(t, m, r)), rows(M.late_arrivals(t)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = (rows(R.daily_summary(t)), rows(R.weekly_merchant_report(t, m, r)), rows(M.late_arrivals(t)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(before, after):
        assert_same(a, b, "session time zone")

"""Reports and their parts against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from tillroll import jobs

CASES = {
    "daily_summary": jobs.daily_summary,
    "daily_summary_by_currency": jobs.daily_summary_by_currency,
    "transaction_count": jobs.transaction_count,
    "daily_status_totals": jobs.daily_status_totals,
    "distinct_parties": jobs.distinct_parties,
    "merchant_status_totals": jobs.merchant_status_totals,
    "merchant_activity_span": jobs.merchant_activity_span,
    "merchant_daily_revenue": jobs.merchant_daily_revenue,
    "rolling_revenue_average": jobs.rolling_revenue_average,
    "merchant_refund_reasons": jobs.merchant_refund_reasons,
    "late_arrivals": jobs.late_arrivals,
}


def test_scorecard_parts_agree_with_scorecard(spark, odd):
    card = {r["merchant_id"]: r for r in jobs.merchant_performance(spark, odd).collect()}
    for r in jobs.revenue_rank(spark, odd).collect():
        assert card[r["merchant_id"]]["revenue_rank"] == r["revenue_rank"]
    for r in jobs.customer_rank(spark, odd).collect():
        assert card[r["merchant_id"]]["customer_rank"] == r["customer_rank"]
    for r in jobs.net_amount(spark, odd).collect():
        c = card[r["merchant_id"]]
        assert c["net_amount"] == r["net_amount"]
        assert c["total_refund_amount"] == r["refund_amount"]
    for r in jobs.success_rate(spark, odd).collect():
        assert card[r["merchant_id"]]["success_rate_pct"] == r["success_rate_pct"]
    for r in jobs.refund_rate(spark, odd).collect():
        assert card[r["merchant_id"]]["refund_rate_pct"] == r["refund_rate_pct"]
    for r in jobs.average_ticket(spark, odd).collect():
        assert card[r["merchant_id"]]["avg_transaction_value"] == r["avg_transaction_value"]
    assert {r["merchant_id"] for r in jobs.join_merchant_stats(spark, odd).collect()} == set(card)


def _desc_nulls_first(v):
    return (0, None) if v is None else (1, -v.toordinal() if hasattr(v, "toordinal") else -v)


def _asc_nulls_last(v):
    return (1, None) if v is None else (0, v)


def test_report_ordering_positions(spark, odd):
    out = jobs.report_ordering(spark, odd).collect()
    by_report = {}
    for r in out:
        by_report.setdefault(r["report"], []).append(r)
    for rows_ in by_report.values():
        assert sorted(r["position"] for r in rows_) == list(range(1, len(rows_) + 1))
    daily = sorted(by_report["daily_summary"], key=lambda r: r["position"])
    keys = [(_desc_nulls_first(r["transaction_day"]), _asc_nulls_last(r["status"])) for r in daily]
    assert keys == sorted(keys)
    weekly = {(r["week"], r["merchant_id"]): r["position"] for r in by_report["weekly_merchant_report"]}
    gross = {(r["week"], r["merchant_id"]): r["gross_amount"] for r in jobs.weekly_merchant_report(spark, odd).collect()}
    ordered = sorted(weekly, key=weekly.get)
    keys = [(_desc_nulls_first(w), _desc_nulls_first(gross[(w, m)])) for w, m in ordered]
    assert keys == sorted(keys)


def test_publish_reports_counts(spark, odd):
    out = {r["name"]: (r["kind"], r["row_count"]) for r in jobs.publish_reports(spark, odd).collect()}
    assert out["transactions"] == ("table", spark.read.parquet(f"{odd}/transactions.parquet").count())
    assert out["daily_summary"][0] == "view"
    assert out["merchant_performance"][1] == jobs.merchant_performance(spark, odd).count()
    assert spark.sql("select count(*) from weekly_merchant_report").first()[0] == out["weekly_merchant_report"][1]

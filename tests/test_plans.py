"""Physical plans: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

from tillroll import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (jobs.daily_summary, jobs.weekly_merchant_report, jobs.merchant_performance,
                jobs.latest_weekly_top20):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_status_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.daily_summary(spark, sf001))
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(status), In(status" in plan
    assert "ReadSchema: struct<merchant_id:string,customer_id:string,amount:decimal(10,2),transaction_date" in plan


def test_top20_is_a_distributed_top_k(spark, sf001):
    plan = jobs.latest_weekly_top20(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 20" in plan

"""Streaming reports and ingestion: the result does not depend on arrival order or batch sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows
from tillroll import jobs
from tillroll.plans import ingest as I
from tillroll.schemas import REFUNDS, TRANSACTIONS
from tillroll.session import new_work_folder
from tillroll.sources.tables import Warehouse, read_table
from tillroll.streaming import ingest as SI
from tillroll.streaming import reports as SR


def _arrivals(df, folder, parts, seed):
    """Write a table as ``parts`` files with rows dealt at random, so late rows arrive in any file."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("errorifexists").parquet(folder)
    return folder


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_reports_match_batch_reports(spark, odd, parts):
    root = new_work_folder(spark, "test-streams")
    t = read_table(spark, odd, "transactions")
    r = read_table(spark, odd, "refunds")
    m = read_table(spark, odd, "merchants")
    _arrivals(t, root + "/in/transactions", parts, 7)
    _arrivals(r, root + "/in/refunds", parts, 11)

    def stream(name, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{root}/in/{name}")

    daily = SR.stream_daily_summary(spark, stream("transactions", TRANSACTIONS), root + "/daily")
    assert_same(rows(daily), rows(jobs.daily_summary(spark, odd)), "daily")
    weekly = SR.stream_weekly_merchant_report(spark, stream("transactions", TRANSACTIONS),
                                              stream("refunds", REFUNDS), m, root + "/weekly")
    assert_same(rows(weekly), rows(jobs.weekly_merchant_report(spark, odd)), "weekly")
    card = SR.stream_merchant_performance(spark, stream("transactions", TRANSACTIONS),
                                          stream("refunds", REFUNDS), m, root + "/card")
    assert_same(rows(card), rows(jobs.merchant_performance(spark, odd)), "scorecard")
    # A restart over the same checkpoint consumes nothing new and counts nothing twice.
    again = SR.stream_daily_summary(spark, stream("transactions", TRANSACTIONS), root + "/daily")
    assert_same(rows(again), rows(daily), "daily after restart")


def test_stream_ingest_matches_arrival_order_run(spark, sf001):
    wh = Warehouse(spark, new_work_folder(spark, "test-stream-ingest"), base=sf001)
    stream = spark.readStream.schema(read_table(spark, sf001, "landing_files").schema).parquet(
        f"{sf001}/landing_files.parquet*")
    got = SI.stream_ingest(spark, stream, wh, wh.root + "/ckpt")
    batch_wh = Warehouse(spark, new_work_folder(spark, "test-arrival"), base=sf001)
    want = I.run_ingest(spark, read_table(spark, sf001, "landing_files"), batch_wh, I.ARRIVAL).outcomes
    assert_same(rows(got), rows(want.select(*I.OUTCOME_COLUMNS)), "stream ingest")
    again = SI.stream_ingest(spark, stream, wh, wh.root + "/ckpt")
    assert_same(rows(again), rows(got), "restart")


def test_compacted_partials_give_the_same_report(spark, odd):
    root = new_work_folder(spark, "test-compact")
    t = read_table(spark, odd, "transactions")
    _arrivals(t, root + "/in", 4, 3)
    stream = spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", 1).parquet(root + "/in")
    before = rows(SR.stream_daily_summary(spark, stream, root + "/daily"))
    store = SR.PartialStore(spark, root + "/daily/partials")
    SR.compact_daily_partials(store)
    assert len(store._live("daily_totals")) == 1
    assert_same(rows(SR.daily_summary_now(store)), before, "after compaction")


def test_compacted_scorecard_partials_give_the_same_scorecard(spark, odd):
    root = new_work_folder(spark, "test-compact-card")
    t, r, m = (read_table(spark, odd, n) for n in ("transactions", "refunds", "merchants"))
    _arrivals(t, root + "/in/transactions", 3, 5)
    _arrivals(r, root + "/in/refunds", 3, 6)

    def stream(name, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/{name}")

    before = rows(SR.stream_merchant_performance(spark, stream("transactions", TRANSACTIONS),
                                                 stream("refunds", REFUNDS), m, root + "/card"))
    store = SR.PartialStore(spark, root + "/card/partials")
    SR.compact_scorecard_partials(store)
    assert_same(rows(SR.scorecard_now(store, m)), before, "scorecard after compaction")

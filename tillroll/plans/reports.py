"""The three published reports, their optional variants, and their publication as SQL views.

* ``daily_summary``: per calendar day and status (completed, pending, refunded) the count,
  amount total, exact mean and distinct merchants and customers.
* ``weekly_merchant_report``: per week and merchant the sale count, gross, refunds, net and
  distinct customers of completed and refunded sales. Refunds are paired with their transaction
  before aggregating, so a transaction with k refunds counts k times in the count and gross;
  this is the established definition of the report and is kept on purpose.
  ``weekly_merchant_report_corrected`` counts each transaction once.
* ``merchant_performance``: one scorecard row per merchant that has transactions, with status
  counts, completed revenue, refunds, rates, activity span, latest trading day trend and two
  global ranks. Aggregates are computed before the joins, so each join sees one row per merchant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import metrics as M
from tillroll.operators.ordering import with_positions
from tillroll.schemas import DAILY_STATUSES, MONEY_NET, MONEY_SUM, RATIO

DAILY_SUMMARY_COLUMNS = ["transaction_day", "status", "transaction_count", "total_amount",
                         "avg_amount", "active_merchants", "unique_customers"]
WEEKLY_COLUMNS = ["week", "merchant_id", "merchant_name", "category", "transaction_count",
                  "gross_amount", "total_refunds", "net_amount", "unique_customers"]
SCORECARD_COLUMNS = [
    "merchant_id", "merchant_name", "category", "country", "merchant_status", "total_transactions",
    "completed_count", "failed_count", "refunded_count", "success_rate_pct", "gross_completed_amount",
    "total_refund_amount", "net_amount", "refund_rate_pct", "unique_customers", "avg_transaction_value",
    "first_transaction", "last_transaction", "latest_daily_amount", "rolling_7d_avg_amount",
    "revenue_rank", "customer_rank"]


def daily_summary(transactions: DataFrame) -> DataFrame:
    """Daily report over completed, pending and refunded transactions (exact status text)."""
    return M.daily_totals_with_parties(M.filter_by_status(transactions, DAILY_STATUSES))


def daily_summary_by_currency(transactions: DataFrame) -> DataFrame:
    """The daily report split by stored currency; amounts are never summed across currencies."""
    return M.daily_totals_with_parties(M.filter_by_status(transactions, DAILY_STATUSES),
                                       extra_keys=("currency",))


def _weekly(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame,
            count_each_refund: bool) -> DataFrame:
    totals = M.weekly_paired_totals(transactions, refunds, count_each_refund=count_each_refund)
    m = merchants.select("merchant_id", "merchant_name", "category")
    return (totals.join(m, "merchant_id", "inner")
            .withColumn("net_amount", (F.col("gross_amount") - F.col("total_refunds")).cast(MONEY_NET))
            .select(*WEEKLY_COLUMNS))


def weekly_merchant_report(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Weekly report per merchant, counting a transaction once per refund (the report's rule)."""
    return _weekly(transactions, merchants, refunds, count_each_refund=True)


def weekly_merchant_report_corrected(transactions: DataFrame, merchants: DataFrame,
                                     refunds: DataFrame) -> DataFrame:
    """Weekly report per merchant where each transaction counts once in count and gross."""
    return _weekly(transactions, merchants, refunds, count_each_refund=False)


def scorecard_parts(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> dict:
    """The aggregates the scorecard joins: stats, refund totals and latest trading day."""
    stats = M.merchant_stats(transactions)
    refund_totals = M.merchant_refund_totals(transactions, refunds)
    latest = M.latest_trading_day(M.rolling_revenue_average(M.merchant_daily_revenue(transactions)))
    return {"stats": stats, "refund_totals": refund_totals, "latest": latest}


def merchant_performance(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Merchant scorecard: one row per merchant with at least one transaction."""
    parts = scorecard_parts(transactions, merchants, refunds)
    return scorecard_from_parts(merchants, parts["stats"], parts["refund_totals"], parts["latest"])


def scorecard_from_parts(merchants: DataFrame, stats: DataFrame, refund_totals: DataFrame,
                         latest: DataFrame) -> DataFrame:
    """Assemble the scorecard from per-merchant stats, refund totals and latest trading day."""
    m = merchants.select("merchant_id", "merchant_name", "category", "country",
                         F.col("status").alias("merchant_status"))
    refunds_by_merchant = refund_totals.select(
        "merchant_id", F.col("refund_amount").alias("total_refund_amount"))
    latest = latest.select(
        "merchant_id", F.col("daily_amount").alias("latest_daily_amount"),
        F.col("rolling_avg").alias("rolling_7d_avg_amount"))
    card = (M.join_merchant_stats(m, stats)
            .join(refunds_by_merchant, "merchant_id", "left")
            .join(latest, "merchant_id", "left"))
    net, _ = M.net_amounts("gross_completed_amount", "total_refund_amount")
    card = (card
            .withColumn("success_rate_pct", M.success_rate("completed_count", "total_transactions"))
            .withColumn("net_amount", net)
            .withColumn("refund_rate_pct", M.refund_rate("total_refund_amount", "gross_completed_amount"))
            .withColumn("avg_transaction_value", M.average_ticket("gross_completed_amount", "completed_count")))
    card = M.rank_desc(card, "gross_completed_amount", "revenue_rank")
    card = M.rank_desc(card, "unique_customers", "customer_rank")
    return card.select(
        *[F.col(c) for c in SCORECARD_COLUMNS[:10]],
        F.col("gross_completed_amount").cast(MONEY_SUM), F.col("total_refund_amount").cast(MONEY_SUM),
        F.col("net_amount"), F.col("refund_rate_pct").cast(RATIO), F.col("unique_customers"),
        F.col("avg_transaction_value"), F.col("first_transaction"), F.col("last_transaction"),
        F.col("latest_daily_amount").cast(MONEY_SUM), F.col("rolling_7d_avg_amount").cast(RATIO),
        F.col("revenue_rank"), F.col("customer_rank"))


def latest_weekly_top20(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame,
                        n: int = 20) -> DataFrame:
    """The first ``n`` weekly report rows by newest week (null week first), then merchant name.

    ``limit`` after ``orderBy`` plans as a distributed top-k (each task keeps its best n rows);
    merchant_id breaks name ties so the result is repeatable. Positions are numbered over the
    n kept rows only, so the numbering window is bounded by n. Only the newest weeks that hold n rows
    are computed; with tables stored by day (column ``day``), only those are read.
    """
    first = M.start_of_latest(transactions, merchants, n)
    transactions, refunds = M.since(transactions, first), M.since(refunds, first)
    order = [F.col("week").desc_nulls_first(), F.col("merchant_name").asc_nulls_last(),
             F.col("merchant_id").asc_nulls_last()]
    top = weekly_merchant_report(transactions, merchants, refunds).orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select("position", *WEEKLY_COLUMNS)


def report_ordering(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each report row's 1-based place in its report's documented order."""
    daily = with_positions(daily_summary(transactions),
                           [F.col("transaction_day").desc_nulls_first(), F.col("status").asc_nulls_last()])
    weekly = with_positions(weekly_merchant_report(transactions, merchants, refunds),
                            [F.col("week").desc_nulls_first(), F.col("gross_amount").desc_nulls_first()])
    card = with_positions(merchant_performance(transactions, merchants, refunds),
                          [F.col("gross_completed_amount").desc_nulls_first()])
    none_date = F.lit(None).cast("date")
    none_text = F.lit(None).cast("string")
    return (daily.select(F.lit("daily_summary").alias("report"), "position", "transaction_day", "status",
                         none_date.alias("week"), none_text.alias("merchant_id"))
            .unionByName(weekly.select(F.lit("weekly_merchant_report").alias("report"), "position",
                                       none_date.alias("transaction_day"), none_text.alias("status"),
                                       "week", "merchant_id"))
            .unionByName(card.select(F.lit("merchant_performance").alias("report"), "position",
                                     none_date.alias("transaction_day"), none_text.alias("status"),
                                     none_date.alias("week"), "merchant_id")))


def transaction_count(transactions: DataFrame) -> DataFrame:
    """Health check: the number of stored transactions."""
    return transactions.agg(F.count(F.lit(1)).alias("transaction_count"))


REPORTS = {
    "daily_summary": lambda t: daily_summary(t["transactions"]),
    "weekly_merchant_report": lambda t: weekly_merchant_report(t["transactions"], t["merchants"], t["refunds"]),
    "merchant_performance": lambda t: merchant_performance(t["transactions"], t["merchants"], t["refunds"]),
}


def publish_names(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the given tables and the three reports over them as views.

    Views are lazy: a later select re-reads the tables it was defined over. Call this again
    after each load so the names cover newly appended rows.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    for name, build in REPORTS.items():
        build(tables).createOrReplaceTempView(name)


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the tables and reports as views, and report each name's row count."""
    publish_names(spark, tables)
    kinds = [(name, "table") for name in tables] + [(name, "view") for name in REPORTS]
    return reduce(DataFrame.unionByName, (
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        for name, kind in kinds))

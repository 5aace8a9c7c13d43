"""Building blocks of the reports: status populations, joins, aggregates, windows and rates.

All functions take and return DataFrames. Status values compare as exact text, ids compare as
exact text, nulls are never replaced by zero unless a rule says so, and money stays decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_bucket, week_bucket
from tillroll.functions.money import exact_mean, percentage, rounded_ratio
from tillroll.schemas import MONEY_NET, MONEY_SUM, POPULATIONS, TREND_STATUSES, WEEKLY_STATUSES


def filter_by_status(transactions: DataFrame, statuses: list[str]) -> DataFrame:
    """Transactions whose status equals one of ``statuses`` exactly (pushed down to the scan)."""
    return transactions.where(F.col("status").isin(statuses))


def status_populations(transactions: DataFrame) -> DataFrame:
    """One row per population ('daily', 'weekly', 'trend') and transaction that belongs to it.

    A single pass tags each row with every population it belongs to, instead of one scan per
    population.
    """
    tags = [F.when(F.col("status").isin(statuses), F.lit(name)) for name, statuses in POPULATIONS.items()]
    everything = sorted({s for statuses in POPULATIONS.values() for s in statuses})
    return (filter_by_status(transactions, everything)
            .select(F.explode(F.array_compact(F.array(*tags))).alias("population"), "transaction_id"))


def join_merchants(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions with their merchant's name and category; unknown or null merchants drop out.

    The merchant dimension is small and bounded; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and keeps a shuffle join otherwise.
    """
    m = merchants.select("merchant_id", "merchant_name", "category")
    return transactions.join(m, "merchant_id", "inner")


def join_refunds(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """One-to-many outer pairing: a transaction with k refunds gives k rows, with none one row."""
    r = (refunds.where(F.col("transaction_id").isNotNull())
         .select("transaction_id", "refund_id", F.col("amount").alias("refund_amount")))
    t = transactions.select("transaction_id", F.col("amount").alias("transaction_amount"),
                            *[c for c in transactions.columns if c not in ("transaction_id", "amount")])
    return t.join(r, "transaction_id", "left")


def refunds_per_transaction(refunds: DataFrame) -> DataFrame:
    """Per transaction id: number of refunds and their amount sum (null when all amounts are null).

    Pre-aggregating refunds turns the one-to-many refund join into a one-to-one join while keeping
    every figure derived from the paired rows: k refunds pair k times, none pairs once.
    """
    return (refunds.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("refund_rows"), F.sum("amount").alias("refund_sum")))


def daily_status_totals(transactions: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Count, amount sum and exact two-place mean per calendar day and status."""
    return (transactions
            .groupBy(day_bucket(F.col("transaction_date")).alias("transaction_day"), "status", *extra_keys)
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 F.count("amount").alias("amount_count"))
            .withColumn("avg_amount", exact_mean(F.col("total_amount"), F.col("amount_count")))
            .drop("amount_count"))


def daily_totals_with_parties(transactions: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily status totals together with exact distinct merchant and customer counts."""
    return (transactions
            .groupBy(day_bucket(F.col("transaction_date")).alias("transaction_day"), "status", *extra_keys)
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 F.count("amount").alias("amount_count"),
                 F.count_distinct("merchant_id").alias("active_merchants"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .withColumn("avg_amount", exact_mean(F.col("total_amount"), F.col("amount_count")))
            .select("transaction_day", "status", *extra_keys, "transaction_count", "total_amount",
                    "avg_amount", "active_merchants", "unique_customers"))


def distinct_parties(transactions: DataFrame) -> DataFrame:
    """Exact distinct merchants and customers per calendar day, over all statuses."""
    return (transactions
            .groupBy(day_bucket(F.col("transaction_date")).alias("transaction_day"))
            .agg(F.count_distinct("merchant_id").alias("active_merchants"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def weekly_paired_totals(transactions: DataFrame, refunds: DataFrame, count_each_refund: bool = True,
                         with_customers: bool = True, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per week, merchant_id and ``extra_keys`` of the sale: count, gross and refunds of completed and refunded sales.

    With ``count_each_refund`` (the published report's rule) a transaction with k refunds counts
    k times in the count and the gross, as if the refunds were joined before aggregating; without
    it every transaction counts once. Refunds always belong to their transaction's week.

    Sales are totalled without the refunds, as few have any. Only refunded sales meet their refunds, and what
    those add to their week and merchant is then added to the totals.
    """
    sales = filter_by_status(transactions, WEEKLY_STATUSES).select(
        "transaction_id", "merchant_id", "customer_id", "amount", "transaction_date", *extra_keys)
    week = week_bucket(F.col("transaction_date")).alias("week")
    customers = F.count_distinct("customer_id") if with_customers else F.lit(0).cast("bigint")
    totals = sales.groupBy(week, "merchant_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").cast(MONEY_SUM).alias("gross"),
        F.lit(None).cast(MONEY_SUM).alias("refunded"), customers.alias("customers"))
    again = F.col("refund_rows") - 1 if count_each_refund else F.lit(0)
    extra = sales.join(refunds_per_transaction(refunds), "transaction_id").groupBy(week, "merchant_id", *extra_keys).agg(
        F.sum(again).cast("bigint").alias("sales"), F.sum(F.col("amount") * again).cast(MONEY_SUM).alias("gross"),
        F.sum("refund_sum").cast(MONEY_SUM).alias("refunded"), F.lit(0).cast("bigint").alias("customers"))
    aggs = [F.sum("sales").alias("transaction_count"), F.sum("gross").cast(MONEY_SUM).alias("gross_amount"),
            F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY_SUM).alias("total_refunds")]
    if with_customers:
        aggs.append(F.sum("customers").alias("unique_customers"))
    return totals.unionByName(extra).groupBy("week", "merchant_id", *extra_keys).agg(*aggs)


def since(rows: DataFrame, first: dt.date | None) -> DataFrame:
    """Undated rows and those from a day on. Tables stored by day have a column ``day``, whose other days stay unread."""
    column = next((c for c in ("day", "transaction_date") if c in rows.columns), None)
    if first is None or column is None:
        return rows
    return rows.where(F.col(column).isNull() | (F.col(column) >= F.lit(first).cast(rows.schema[column].dataType)))


def start_of_latest(transactions: DataFrame, merchants: DataFrame, n: int) -> dt.date | None:
    """The Monday from which on the weekly report has ``n`` rows, or all its rows; None when no transaction is dated.

    Looks at the newest week first, then at ever more weeks, so that old transactions are only read when they are needed.
    """
    column = "day" if "day" in transactions.columns else "transaction_date"
    span = transactions.agg(F.to_date(F.min(column)).alias("oldest"), F.to_date(F.max(column)).alias("newest")).first()
    if span["newest"] is None:
        return None
    first, weeks = span["newest"] - dt.timedelta(days=span["newest"].weekday()), 1
    while first > span["oldest"]:
        sales = filter_by_status(since(transactions, first), WEEKLY_STATUSES).join(merchants.select("merchant_id"), "merchant_id", "left_semi")
        if sales.select(week_bucket(F.col("transaction_date")), "merchant_id").distinct().limit(n).count() >= n:
            break
        first, weeks = first - dt.timedelta(weeks=weeks), 2 * weeks
    return first


def currency_exposure(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per week, known merchant and stored currency: sales, gross, refunds and net of completed and refunded sales.

    Every sale counts once, refunds take their sale's week and currency, and nothing is converted. A null currency is a group.
    """
    totals = weekly_paired_totals(transactions, refunds, count_each_refund=False, with_customers=False, extra_keys=("currency",))
    return (totals.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
            .select("week", "merchant_id", "currency", "transaction_count", "gross_amount", "total_refunds",
                    net_amounts("gross_amount", "total_refunds")[0].alias("net_amount")))


def merchant_stats(transactions: DataFrame) -> DataFrame:
    """Per merchant_id over all statuses: counts by status, completed amount, customers and span."""
    status = F.col("status")
    return (transactions.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(status == "completed").alias("completed_count"),
                 F.count_if(status == "failed").alias("failed_count"),
                 F.count_if(status == "refunded").alias("refunded_count"),
                 F.sum(F.when(status == "completed", F.col("amount")).otherwise(F.lit(0)))
                 .cast(MONEY_SUM).alias("gross_completed_amount"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.min("transaction_date").alias("first_transaction"),
                 F.max("transaction_date").alias("last_transaction")))


def merchant_status_totals(transactions: DataFrame) -> DataFrame:
    return merchant_stats(transactions).select(
        "merchant_id", "total_transactions", "completed_count", "failed_count", "refunded_count",
        "gross_completed_amount", "unique_customers")


def merchant_activity_span(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("merchant_id")
            .agg(F.min("transaction_date").alias("first_transaction"),
                 F.max("transaction_date").alias("last_transaction")))


def merchant_refund_totals(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Distinct refund count and refund sum (0.00 when none) per merchant, over its completed and
    refunded transactions; merchants without such transactions have no row.

    Only sales with refunds are joined; all others just put their merchant on the list."""
    sales = filter_by_status(transactions, WEEKLY_STATUSES).select("transaction_id", "merchant_id")
    r = (refunds.where(F.col("transaction_id").isNotNull())
         .select("transaction_id", "refund_id", "amount"))
    refunded = sales.join(r, "transaction_id").groupBy("merchant_id").agg(
        F.count_distinct("refund_id").alias("refunds"), F.sum("amount").cast(MONEY_SUM).alias("refunded"))
    selling = sales.select("merchant_id").distinct().select(
        "merchant_id", F.lit(0).cast("bigint").alias("refunds"), F.lit(None).cast(MONEY_SUM).alias("refunded"))
    return (selling.unionByName(refunded).groupBy("merchant_id")
            .agg(F.sum("refunds").alias("refund_count"),
                 F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY_SUM).alias("refund_amount")))


def merchant_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Completed revenue per merchant and calendar day; days without a completed sale have no row."""
    return (filter_by_status(transactions, TREND_STATUSES)
            .groupBy("merchant_id", day_bucket(F.col("transaction_date")).alias("txn_date"))
            .agg(F.sum("amount").cast(MONEY_SUM).alias("daily_amount")))


def rolling_revenue_average(daily: DataFrame) -> DataFrame:
    """Mean of the non-null daily amounts of each row and up to six earlier trading-day rows.

    The frame counts rows, not days; rows are ordered by date with the null date last. The
    window partitions by merchant over already aggregated rows, so a partition holds at most one
    row per trading day however many sales a merchant has.
    """
    w = (Window.partitionBy("merchant_id").orderBy(F.col("txn_date").asc_nulls_last())
         .rowsBetween(-6, Window.currentRow))
    return daily.withColumn(
        "rolling_avg", exact_mean(F.sum("daily_amount").over(w), F.count("daily_amount").over(w)))


def latest_trading_day(rolling: DataFrame) -> DataFrame:
    """Each merchant's newest trading-day row (the null date counts as newest).

    Newest-first with the null date first is exactly the reverse of the rolling window's order
    (oldest first, null date last), and a merchant has one row per day, so the newest row is the
    last one in that order: numbering rows in the same order reuses the rolling window's sort.
    """
    ordered = Window.partitionBy("merchant_id").orderBy(F.col("txn_date").asc_nulls_last())
    whole = Window.partitionBy("merchant_id")
    return (rolling.withColumn("_row", F.row_number().over(ordered))
            .withColumn("_rows", F.count(F.lit(1)).over(whole))
            .where(F.col("_row") == F.col("_rows")).drop("_row", "_rows"))


def join_merchant_stats(merchants: DataFrame, stats: DataFrame) -> DataFrame:
    """Merchants joined to their totals: merchants without transactions vanish."""
    return merchants.join(stats, "merchant_id", "inner")


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Global rank by ``value`` descending, nulls first; ties share a rank and leave gaps.

    The input holds one row per merchant, so the global window's single partition is bounded by
    the merchant count, not by transaction volume.
    """
    w = Window.orderBy(F.col(value).desc_nulls_first())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def net_amounts(gross: str, refund: str) -> tuple:
    """(null-keeping net, zero-filling net) column expressions."""
    net = (F.col(gross) - F.col(refund)).cast(MONEY_NET)
    zero_filled = (F.col(gross) - F.coalesce(F.col(refund), F.lit(0))).cast(MONEY_NET)
    return net, zero_filled


def success_rate(completed: str, total: str):
    return percentage(F.col(completed), F.col(total))


def refund_rate(refund: str, gross: str):
    return percentage(F.col(refund), F.col(gross))


def average_ticket(gross: str, completed: str):
    return exact_mean(F.col(gross), F.col(completed))


def refund_reasons(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per merchant and refund reason: refunds, refunded amount and refunded sales.

    Refunds are attached to their sale's merchant; refunds whose transaction is unknown have no
    merchant and form the null-merchant group, so every refund is counted once.
    """
    sales = transactions.select("transaction_id", "merchant_id")
    r = refunds.select("refund_id", "transaction_id", "amount", "reason")
    return (r.join(sales, "transaction_id", "left")
            .groupBy("merchant_id", "reason")
            .agg(F.count(F.lit(1)).alias("refund_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("refund_amount"),
                 F.count_distinct("transaction_id").alias("refunded_transactions")))


def late_arrivals(transactions: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Per merchant and week of the sale: transactions stored more than ``lag_hours`` after they
    happened, their amount, and the longest delay in hours."""
    hour = 3_600_000_000
    delay_us = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("created_at"))
    late = transactions.where(F.col("transaction_date").isNotNull() & F.col("created_at").isNotNull()
                              & (delay_us > F.lit(lag_hours * hour)))
    return (late.groupBy(week_bucket(F.col("transaction_date")).alias("week"), "merchant_id")
            .agg(F.count(F.lit(1)).alias("late_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("late_amount"),
                 F.max(delay_us).alias("_max_us"))
            .withColumn("max_delay_hours", rounded_ratio(F.col("_max_us"), F.lit(hour)).cast("decimal(20,2)"))
            .drop("_max_us"))

"""Reports kept current while transactions and refunds arrive, on Structured Streaming.

Each stream is read with ``readStream`` and handled per micro-batch with ``foreachBatch``: the
batch's rows are reduced to mergeable partial results (counts, sums, minimums and maximums,
distinct id pairs, per-transaction refund totals), which are appended to a partial store under
the batch id. The current report is a batch merge of all committed partials, so the result does
not depend on arrival order or batch sizes, and no watermark drops a late row.

Exactly-once: Spark's streaming checkpoint makes every input file part of exactly one batch
id, and the partial store writes each (stream, batch id) at most once - a batch replayed after
a stop finds its committed partial and skips it, while an uncommitted attempt is never read.

State size: the daily report keeps one partial per day and status plus distinct id pairs. The
weekly report and the scorecard join refunds to their transaction's week and merchant; since a
refund may arrive at any time after its sale, the sales side keeps one small row per completed
or refunded transaction and the refund side one (transaction, refund id, amount) row per refund -
the same rows the warehouse stores, pruned to the columns the reports read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import day_bucket
from tillroll.functions.money import exact_mean
from tillroll.operators import metrics as M
from tillroll.plans import reports as R
from tillroll.schemas import DAILY_STATUSES, MONEY_SUM, WEEKLY_STATUSES
from tillroll.sources.tables import _exists


class PartialStore:
    """Append-only partial results, one committed folder per (name, batch id)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, name: str) -> list[str]:
        path = f"{self.root}/{name}"
        if not _exists(self.spark, path):
            return []
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(f"{path}/{s.getPath().getName()}" for s in fs.listStatus(hpath) if s.isDirectory())

    def committed(self, name: str, batch_id: int) -> bool:
        prefix = f"{self.root}/{name}/batch={batch_id}."
        return any(f.startswith(prefix) and _exists(self.spark, f + "/_SUCCESS") for f in self._folders(name))

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        if self.committed(name, batch_id):
            return
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch_id}.{uuid.uuid4().hex[:8]}")

    @staticmethod
    def _batch_of(folder: str) -> int:
        """The batch id a folder covers: its own id, or the last id a snapshot merged."""
        return int(folder.rsplit("/", 1)[-1].split("=", 1)[1].split(".", 1)[0])

    def _live(self, name: str) -> list[str]:
        """Committed folders to read: the newest snapshot and the batches after it."""
        done = [f for f in self._folders(name) if _exists(self.spark, f + "/_SUCCESS")]
        snapshots = [f for f in done if f.rsplit("/", 1)[-1].startswith("snapshot=")]
        batches = [f for f in done if f.rsplit("/", 1)[-1].startswith("batch=")]
        if not snapshots:
            return batches
        newest = max(snapshots, key=self._batch_of)
        covered = self._batch_of(newest)
        return [newest] + [b for b in batches if self._batch_of(b) > covered]

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        live = self._live(name)
        if not live:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*live)

    def compact(self, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge everything committed so far into one snapshot folder.

        Later reads use the newest snapshot plus the batches after it, so the number of folders a
        read touches stays small on a long-running stream. Earlier folders are left in place; a
        snapshot that fails part way is never read.
        """
        live = self._live(name)
        if len(live) < 2:
            return
        covered = max(self._batch_of(f) for f in live)
        merged = merge(self.spark.read.schema(schema).parquet(*live))
        merged.write.mode("errorifexists").parquet(f"{self.root}/{name}/snapshot={covered}.{uuid.uuid4().hex[:8]}")


def consume(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
            available_now: bool = True, processing_time: str | None = None):
    """Start a streaming query that hands each micro-batch to ``handler``.

    With ``available_now`` the query processes everything present and stops (the call waits for
    it); otherwise it runs on ``processing_time`` and the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


# Daily summary ----------------------------------------------------------------------------------

DAILY_TOTALS = T.StructType([
    T.StructField("transaction_day", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("s", MONEY_SUM), T.StructField("m", T.LongType())])
DAY_PAIRS = T.StructType([
    T.StructField("transaction_day", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("party", T.StringType())])


def daily_partials(batch: DataFrame, store: PartialStore, batch_id: int) -> None:
    pop = (M.filter_by_status(batch, DAILY_STATUSES)
           .withColumn("transaction_day", day_bucket(F.col("transaction_date"))))
    store.append("daily_totals", pop.groupBy("transaction_day", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_SUM).alias("s"),
        F.count("amount").alias("m")), batch_id)
    for col, name in (("merchant_id", "daily_merchants"), ("customer_id", "daily_customers")):
        store.append(name, pop.where(F.col(col).isNotNull())
                     .select("transaction_day", "status", F.col(col).alias("party")).distinct(), batch_id)


def daily_summary_now(store: PartialStore) -> DataFrame:
    keys = ["transaction_day", "status"]
    totals = store.read("daily_totals", DAILY_TOTALS).groupBy(*keys).agg(
        F.sum("n").alias("transaction_count"), F.sum("s").cast(MONEY_SUM).alias("total_amount"),
        F.sum("m").alias("amount_count"))

    def distinct_count(name: str, alias: str) -> DataFrame:
        return (store.read(name, DAY_PAIRS).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
                .select(F.col("transaction_day").alias("_d"), F.col("status").alias("_s"), alias))

    out = totals
    for name, alias in (("daily_merchants", "active_merchants"), ("daily_customers", "unique_customers")):
        counts = distinct_count(name, alias)
        out = (out.join(counts, F.col("transaction_day").eqNullSafe(F.col("_d"))
                        & F.col("status").eqNullSafe(F.col("_s")), "left").drop("_d", "_s")
               .withColumn(alias, F.coalesce(F.col(alias), F.lit(0)).cast("bigint")))
    return out.select("transaction_day", "status", F.col("transaction_count").cast("bigint"), "total_amount",
                      exact_mean(F.col("total_amount"), F.col("amount_count")).alias("avg_amount"),
                      "active_merchants", "unique_customers")


def compact_daily_partials(store: PartialStore) -> None:
    """Fold the daily partials into snapshots (sums per day and status, distinct id pairs)."""
    keys = ["transaction_day", "status"]
    store.compact("daily_totals", DAILY_TOTALS, lambda df: df.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("s").cast(MONEY_SUM).alias("s"),
        F.sum("m").cast("bigint").alias("m")))
    for name in ("daily_merchants", "daily_customers"):
        store.compact(name, DAY_PAIRS, lambda df: df.distinct())


def stream_daily_summary(spark: SparkSession, transactions: DataFrame, root: str) -> DataFrame:
    """Consume a transactions stream into the daily partials and return the current report."""
    store = PartialStore(spark, root + "/partials")
    consume(transactions, lambda df, bid: daily_partials(df, store, bid), root + "/checkpoint/daily")
    return daily_summary_now(store)


# Weekly report and scorecard: sales and refund partials -----------------------------------------

SALES = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("merchant_id", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("transaction_date", T.TimestampNTZType()), T.StructField("status", T.StringType())])
REFUND_ROWS = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("refund_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2))])


def sales_partials(batch: DataFrame, store: PartialStore, batch_id: int) -> None:
    """Completed and refunded sales, one small row each, for refunds that may come later."""
    store.append("sales", M.filter_by_status(batch, WEEKLY_STATUSES).select(*SALES.fieldNames()), batch_id)


def refund_partials(batch: DataFrame, store: PartialStore, batch_id: int) -> None:
    store.append("refunds", batch.where(F.col("transaction_id").isNotNull())
                 .select(*REFUND_ROWS.fieldNames()), batch_id)


def weekly_report_now(store: PartialStore, merchants: DataFrame, corrected: bool = False) -> DataFrame:
    sales = store.read("sales", SALES)
    refunds = store.read("refunds", REFUND_ROWS)
    return (R.weekly_merchant_report_corrected if corrected else R.weekly_merchant_report)(sales, merchants, refunds)


def stream_weekly_merchant_report(spark: SparkSession, transactions: DataFrame, refunds: DataFrame,
                                  merchants: DataFrame, root: str) -> DataFrame:
    """Consume transaction and refund streams; return the current weekly report."""
    store = PartialStore(spark, root + "/partials")
    consume(transactions, lambda df, bid: sales_partials(df, store, bid), root + "/checkpoint/sales")
    consume(refunds, lambda df, bid: refund_partials(df, store, bid), root + "/checkpoint/refunds")
    return weekly_report_now(store, merchants)


STATS = T.StructType([
    T.StructField("merchant_id", T.StringType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("completed_count", T.LongType()), T.StructField("failed_count", T.LongType()),
    T.StructField("refunded_count", T.LongType()), T.StructField("gross_completed_amount", MONEY_SUM),
    T.StructField("first_transaction", T.TimestampNTZType()),
    T.StructField("last_transaction", T.TimestampNTZType())])
MERCHANT_CUSTOMERS = T.StructType([
    T.StructField("merchant_id", T.StringType()), T.StructField("customer_id", T.StringType())])
DAILY_REVENUE = T.StructType([
    T.StructField("merchant_id", T.StringType()), T.StructField("txn_date", T.DateType()),
    T.StructField("daily_amount", MONEY_SUM)])


def scorecard_partials(batch: DataFrame, store: PartialStore, batch_id: int) -> None:
    stats = M.merchant_stats(batch).drop("unique_customers")
    store.append("merchant_stats", stats, batch_id)
    store.append("merchant_customers", batch.where(F.col("customer_id").isNotNull())
                 .select("merchant_id", "customer_id").distinct(), batch_id)
    store.append("daily_revenue", M.merchant_daily_revenue(batch), batch_id)
    sales_partials(batch, store, batch_id)


def scorecard_now(store: PartialStore, merchants: DataFrame) -> DataFrame:
    s = store.read("merchant_stats", STATS).groupBy("merchant_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_transactions", "completed_count", "failed_count",
                                                     "refunded_count")],
        F.sum("gross_completed_amount").cast(MONEY_SUM).alias("gross_completed_amount"),
        F.min("first_transaction").alias("first_transaction"), F.max("last_transaction").alias("last_transaction"))
    customers = (store.read("merchant_customers", MERCHANT_CUSTOMERS).distinct()
                 .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("unique_customers")))
    stats = (s.join(customers, s["merchant_id"].eqNullSafe(customers["merchant_id"]), "left")
             .select(s["*"], F.coalesce(customers["unique_customers"], F.lit(0)).cast("bigint").alias("unique_customers")))
    daily = (store.read("daily_revenue", DAILY_REVENUE).groupBy("merchant_id", "txn_date")
             .agg(F.sum("daily_amount").cast(MONEY_SUM).alias("daily_amount")))
    latest = M.latest_trading_day(M.rolling_revenue_average(daily))
    refund_totals = M.merchant_refund_totals(store.read("sales", SALES), store.read("refunds", REFUND_ROWS))
    return R.scorecard_from_parts(merchants, stats, refund_totals, latest)


def compact_sales_partials(store: PartialStore) -> None:
    """Fold per-batch sales and refund rows into single snapshots (rows are kept as they are)."""
    store.compact("sales", SALES, lambda df: df)
    store.compact("refunds", REFUND_ROWS, lambda df: df)


def compact_scorecard_partials(store: PartialStore) -> None:
    """Fold the scorecard partials into snapshots: per-merchant stats, customer pairs, daily sums."""
    store.compact("merchant_stats", STATS, lambda df: df.groupBy("merchant_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_transactions", "completed_count", "failed_count",
                                                     "refunded_count")],
        F.sum("gross_completed_amount").cast(MONEY_SUM).alias("gross_completed_amount"),
        F.min("first_transaction").alias("first_transaction"), F.max("last_transaction").alias("last_transaction")))
    store.compact("merchant_customers", MERCHANT_CUSTOMERS, lambda df: df.distinct())
    store.compact("daily_revenue", DAILY_REVENUE, lambda df: df.groupBy("merchant_id", "txn_date").agg(
        F.sum("daily_amount").cast(MONEY_SUM).alias("daily_amount")))
    compact_sales_partials(store)


def stream_merchant_performance(spark: SparkSession, transactions: DataFrame, refunds: DataFrame,
                                merchants: DataFrame, root: str) -> DataFrame:
    """Consume transaction and refund streams; return the current merchant scorecard."""
    store = PartialStore(spark, root + "/partials")
    consume(transactions, lambda df, bid: scorecard_partials(df, store, bid), root + "/checkpoint/scorecard")
    consume(refunds, lambda df, bid: refund_partials(df, store, bid), root + "/checkpoint/refunds")
    return scorecard_now(store, merchants)

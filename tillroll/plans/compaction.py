"""Storing the warehouse's large tables by day.

Loads append a few files each, in the order in which they come. ``compact`` writes all transactions and refunds anew, divided by the
calendar day of the transaction and, within each day, into buckets of transaction ids. A report on recent weeks then reads only the
days of those weeks, and sales meet their refunds without moving, as both lie in the same bucket.

The new tables become the warehouse's base tables in one step, when all of them are complete. Until then, and for anyone who has
opened the warehouse before, the earlier tables stay as they are. Finish or restart a stopped load before compacting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_bucket
from tillroll.schemas import MONEY_SUM
from tillroll.sources.tables import Warehouse, write_by_day

#: Transactions to store in one file, if a day has as many.
ROWS_PER_FILE = 2_000_000


def with_days(transactions: DataFrame, refunds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``day``: the transaction's, also for its refunds; null if that is unknown."""
    dated = transactions.withColumn("day", day_bucket(F.col("transaction_date")))
    paired = refunds.where(F.col("transaction_id").isNotNull())
    days = (dated.select("transaction_id", "day").join(paired.select("transaction_id"), "transaction_id", "left_semi")
            .groupBy("transaction_id").agg(F.min("day").alias("day")))
    unpaired = refunds.where(F.col("transaction_id").isNull()).withColumn("day", F.lit(None).cast("date"))
    return dated, paired.join(days, "transaction_id", "left").select(*refunds.columns, "day").unionByName(unpaired)


def compact(warehouse: Warehouse, buckets: int | None = None) -> Warehouse:
    """Store the warehouse's tables anew, transactions and refunds by day; returns the warehouse with the new tables.

    ``buckets`` is the number of files of a day; by default it follows from the average number of transactions a day. Every row keeps
    all its values, and the load log keeps its lines.
    """
    tables = {name: warehouse.table(name) for name in ("merchants", "customers", "transactions", "refunds", "load_log")}
    if buckets is None:
        size = tables["transactions"].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(day_bucket(F.col("transaction_date"))).alias("days")).first()
        buckets = 1 + size["rows"] // (max(size["days"], 1) * ROWS_PER_FILE)
    base = warehouse.next_reset()
    for name, rows in zip(("transactions", "refunds"), with_days(tables["transactions"], tables["refunds"]), strict=True):
        write_by_day(rows, base, name, buckets)
    for name in ("merchants", "customers", "load_log"):  # the load log comes last, as it makes the new tables current
        tables[name].coalesce(1 if name == "load_log" else 64).write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
    return Warehouse(warehouse.spark, warehouse.folder)


def day_totals(warehouse: Warehouse) -> DataFrame:
    """Per day under which rows are stored: number and amount of its transactions and refunds."""
    none = F.lit(None).cast("decimal(20,2)")
    t = warehouse.by_day("transactions").select("day", F.lit(1).alias("t"), F.col("amount").alias("t_amount"), F.lit(0).alias("r"), none.alias("r_amount"))
    r = warehouse.by_day("refunds").select("day", F.lit(0).alias("t"), none.alias("t_amount"), F.lit(1).alias("r"), F.col("amount").alias("r_amount"))

    def total(amount: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)

    return t.unionByName(r).groupBy("day").agg(
        F.sum("t").alias("transaction_count"), total("t_amount").alias("transaction_amount"),
        F.sum("r").alias("refund_count"), total("r_amount").alias("refund_amount"))

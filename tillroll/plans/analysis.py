"""Reports beyond the three published ones: sales by group, account statements, retention, recovered payments, and what the load changed.

Sales are completed and refunded transactions of known merchants, as in the weekly report. Amounts are exact decimals, and currencies
are ignored except in the statements. Every report aggregates before it joins or sorts, so a merchant with many sales is no
single task's work.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_bucket
from tillroll.functions.money import percentage
from tillroll.operators import metrics as M
from tillroll.schemas import MONEY_SUM, WEEKLY_STATUSES
from tillroll.session import shuffle_partitions

DAY_MICROSECONDS = 86_400_000_000


def total(amount: Column | str, kind="decimal(20,2)") -> Column:
    """Sum of the non-null amounts, 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)


def sales_of(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    return M.filter_by_status(transactions, WEEKLY_STATUSES).join(merchants.select("merchant_id"), "merchant_id", "left_semi")


def sales_breakdown(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Success, completed revenue and customers by merchant country, category and payment method, with all subtotals.

    The flags all_countries, all_categories and all_methods say which columns a row sums up; those are then null, as are unknown values
    where the flag is false. Transactions are first reduced to one row for each combination and customer. In each subtotal, a customer
    of several groups counts on the first of their rows only, so the subtotals are plain sums and no task holds a set of customers.
    """
    keys = {"country": "all_countries", "category": "all_categories", "payment_method": "all_methods"}
    completed = F.col("status") == "completed"
    rows = (transactions.join(merchants.select("merchant_id", "country", "category"), "merchant_id")
            .groupBy(*keys, "customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(completed).alias("done"), F.sum(F.when(completed, F.col("amount"))).alias("amount"))
            .repartition(shuffle_partitions(transactions.sparkSession), "customer_id"))
    # Each line is one order of the rows, which marks the first row of a customer at several levels.
    for order, sizes in ((("country", "category", "payment_method"), (2, 1, 0)), (("category", "payment_method", "country"), (2, 1)),
                         (("payment_method", "country", "category"), (2, 1))):
        for size in sizes:
            first = F.row_number().over(Window.partitionBy("customer_id", *order[:size]).orderBy(*order[size:])) == 1
            rows = rows.withColumn(_level(order[:size]), first & F.col("customer_id").isNotNull())
    rows = rows.withColumn(_level(keys), F.col("customer_id").isNotNull())
    levels = [kept for size in range(4) for kept in combinations(keys, size)]
    sums = rows.cube(*keys).agg(
        *((F.grouping(key) == 1).alias(flag) for key, flag in keys.items()),
        F.sum("n").alias("transaction_count"), F.sum("done").alias("completed_count"), total("amount").alias("completed_amount"),
        *(F.count_if(_level(kept)).alias(_level(kept)) for kept in levels))
    customers = F.coalesce(*(F.when(reduce(lambda a, b: a & b, (F.col(flag) == F.lit(key not in kept) for key, flag in keys.items())), F.col(_level(kept)))
                             for kept in levels))
    return sums.select(*keys, *keys.values(), "transaction_count", "completed_count",
                       percentage(F.col("completed_count"), F.col("transaction_count")).alias("success_rate_pct"), "completed_amount",
                       customers.alias("unique_customers"))


def _level(kept: Iterable[str]) -> str:
    """Name of the column that marks a customer's first row among those that are equal in the kept columns."""
    return "_".join(["first", *sorted(kept)])


def merchant_statements(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per merchant, currency and month: opening balance, sales, refunds and closing balance.

    A refund counts in its own month, under its sale's merchant and currency. Months without movement have no row; undated
    movements form a last month, null.
    """
    sales = sales_of(transactions, merchants).select("transaction_id", "merchant_id", "currency", "amount", "transaction_date")
    none = F.lit(None).cast("decimal(10,2)")

    def month(date: str) -> Column:
        return F.trunc(F.to_date(date), "month").alias("month")

    sold = sales.select("merchant_id", "currency", month("transaction_date"), F.col("amount").alias("sold"), none.alias("paid_back"))
    returned = refunds.where(F.col("transaction_id").isNotNull()).select("transaction_id", month("refund_date"), F.col("amount").alias("paid_back"))
    returned = sales.drop("amount").join(returned, "transaction_id").select("merchant_id", "currency", "month", none.alias("sold"), "paid_back")
    months = sold.unionByName(returned).groupBy("merchant_id", "currency", "month").agg(
        total("sold").alias("sales_amount"), total("paid_back").alias("refund_amount"))

    account = Window.partitionBy("merchant_id", "currency").orderBy(F.col("month").asc_nulls_last())
    change = (F.col("sales_amount") - F.col("refund_amount")).cast("decimal(38,2)")
    before = F.sum(change).over(account.rowsBetween(Window.unboundedPreceding, -1))
    return (months.withColumn("opening_balance", F.coalesce(before, F.lit(0)).cast("decimal(38,2)"))
            .withColumn("closing_balance", (F.col("opening_balance") + change).cast("decimal(38,2)"))
            .select("merchant_id", "currency", "month", "opening_balance", "sales_amount", "refund_amount", "closing_balance"))


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Of a merchant's customers who first bought in a week (the cohort), how many bought in that and in each later week."""
    bought = (M.filter_by_status(transactions, WEEKLY_STATUSES)
              .where(F.col("merchant_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("merchant_id", "customer_id", week_bucket(F.col("transaction_date")).alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("merchant_id", "customer_id"))
    weeks = (bought.withColumn("cohort_week", first)
             .groupBy("merchant_id", "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).alias("week_number"))
             .agg(F.count(F.lit(1)).alias("active_customers")))
    # The whole cohort bought in its first week.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_customers"))).over(Window.partitionBy("merchant_id", "cohort_week"))
    return weeks.withColumn("cohort_size", size).select(
        "merchant_id", "cohort_week", "week_number", "cohort_size", "active_customers",
        percentage(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))


def recovered_payments(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant, failed payments, and those that the customer completed there within the next 24 hours."""
    tried = M.filter_by_status(transactions, ["failed", "completed"]).join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    tried = tried.select("merchant_id", "customer_id", "amount", (F.col("status") == "failed").alias("failed"),
                         F.unix_micros(F.col("transaction_date").cast("timestamp")).alias("at"))
    known = F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    day_after = Window.partitionBy("merchant_id", "customer_id").orderBy("at").rangeBetween(1, DAY_MICROSECONDS)
    followed = tried.where(known).withColumn("recovered", F.coalesce(F.max(~F.col("failed")).over(day_after), F.lit(False)))
    failed = followed.unionByName(tried.where(~known).withColumn("recovered", F.lit(False))).where("failed")
    return (failed.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("failed_count"), F.count_if("recovered").alias("recovered_count"),
                 total("amount").alias("failed_amount"), total(F.when(~F.col("recovered"), F.col("amount"))).alias("lost_amount"))
            .select("merchant_id", "failed_count", "recovered_count",
                    percentage(F.col("recovered_count"), F.col("failed_count")).alias("recovery_rate_pct"), "failed_amount", "lost_amount"))


def reconcile_reports(transactions: DataFrame, merchants: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per merchant, the net amounts of the weekly report and of the scorecard, and the two causes of their difference.

    Only the weekly report includes refunded sales, and it counts a sale once for each refund. As in that report, all sales are totalled
    first, and what their refunds add follows from the few sales that have any.
    """
    money = "decimal(38,2)"
    sales = sales_of(transactions, merchants).select("transaction_id", "merchant_id", "status", F.coalesce("amount", F.lit(0)).alias("amount"))
    refunded = F.when(F.col("status") == "refunded", F.col("amount"))
    sums = sales.groupBy("merchant_id").agg(F.sum("amount").alias("sold"), F.sum(refunded).alias("refunded"))
    extra = sales.join(M.refunds_per_transaction(refunds), "transaction_id").groupBy("merchant_id").agg(
        F.sum(F.col("amount") * (F.col("refund_rows") - 1)).alias("repeated"), F.sum("refund_sum").alias("paid_back"))
    parts = sums.join(extra, "merchant_id", "left").select(
        "merchant_id", *(F.coalesce(c, F.lit(0)).cast(money).alias(c) for c in ("sold", "refunded", "repeated", "paid_back")))
    return parts.select("merchant_id", F.expr("sold + repeated - paid_back").cast(money).alias("weekly_net_amount"),
                        F.expr("sold - refunded - paid_back").cast(money).alias("scorecard_net_amount"),
                        F.col("refunded").alias("refunded_sales_amount"), F.col("repeated").alias("repeated_sales_amount"))


def differs(a: str, b: str, columns: list[str]) -> Column:
    """Whether two joined rows, under the aliases ``a`` and ``b``, differ in any column; nulls are equal."""
    return reduce(lambda x, y: x | y, (~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns))


def report_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the weekly report that are new or have other figures than in an earlier edition, with old and new figures."""
    figures = ["transaction_count", "gross_amount", "total_refunds", "net_amount", "unique_customers"]
    same = F.col("new.week").eqNullSafe(F.col("old.week")) & (F.col("new.merchant_id") == F.col("old.merchant_id"))
    joined = after.alias("new").join(before.alias("old"), same, "left").where(differs("new", "old", figures))
    change = F.when(F.col("old.merchant_id").isNull(), F.lit("new")).otherwise(F.lit("revised"))
    return joined.select("new.week", "new.merchant_id", change.alias("change"),
                         *(c for f in figures for c in (F.col(f"old.{f}").alias(f"previous_{f}"), F.col(f"new.{f}"))))

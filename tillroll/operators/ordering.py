"""Row positions in a sort order, computed without moving all rows into one task.

A global ``row_number()`` window sorts everything in a single partition. Here rows are range
partitioned on the sort keys, numbered within each partition, and shifted by the row count of the
partitions before it; only one count per partition (a list bounded by the partition count) is
combined in a small window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   group: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column giving each row's place in ``order`` (within ``group``).

    Rows tied on every sort key take consecutive positions in an unspecified order.
    """
    group = group or []
    keys = [F.col(g).asc_nulls_last() for g in group] + order
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range bounds come from sampling, and rows reach this point in shuffle order; the
    # partitioned rows are checkpointed once so the numbering and the counts see the same split.
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*keys)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    positioned = (local.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")))
    if group:
        first = positioned.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group]).agg(F.min(name).alias("_first"))
        cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group]
        positioned = (positioned.join(first, cond)
                      .withColumn(name, (F.col(name) - F.col("_first") + 1).cast("bigint"))
                      .drop("_first", *[f"_g_{g}" for g in group]))
    return positioned.drop("_pid", "_local", "_offset")

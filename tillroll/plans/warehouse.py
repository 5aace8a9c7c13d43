"""Warehouse maintenance: resetting to seed tables, table sizes, and export to a database.

``seed_tables`` checks the seed against the table rules (keys, lengths, required values and
references) before writing anything; a seed that breaks a rule raises and leaves every earlier
warehouse as it was. A reset adds a generation to the warehouse folder, with the seed as its base
tables and an empty load log, so nothing is deleted to reset and a reset that stops part way has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import too_long
from tillroll.schemas import DEFAULT_MERCHANT_STATUS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, TABLES, TEXT_LIMITS
from tillroll.sources.tables import ALL_SCHEMAS, Warehouse, conform


class SeedError(ValueError):
    """The seed breaks a key, length, required-value or reference rule."""


def rule_breaks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule: (table_name, rule, detail_count), for the four seed tables."""
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        parts.append(df.agg(F.count_if(F.col(key).isNull()).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"), "n"))
        parts.append(df.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("repeated_key").alias("rule"), "n"))
        long_cols = [too_long(F.col(c), n) for c, n in TEXT_LIMITS[name].items()]
        parts.append(df.agg(F.count_if(F.greatest(*long_cols)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("too_long").alias("rule"), "n"))
        for col in REQUIRED.get(name, []):
            parts.append(df.agg(F.count_if(F.col(col).isNull()).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit("required").alias("rule"), "n"))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        refs = tables[child].where(F.col(column).isNotNull()).select(F.col(column).alias("_ref"))
        keys = tables[parent].select(F.col(parent_key).alias("_ref"))
        parts.append(refs.join(keys, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(child).alias("table_name"), F.lit(f"unknown_{column}").alias("rule"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def seed_tables(spark: SparkSession, root: str, seed: dict[str, DataFrame], check: bool = True) -> Warehouse:
    """Make the warehouse at ``root``, new or in use, hold exactly the seed rows and an empty load log.

    Merchants given without a status column are active. Warehouses opened before the reset keep showing the earlier tables.
    """
    if "status" not in seed["merchants"].columns:
        seed = seed | {"merchants": seed["merchants"].withColumn("status", F.lit(DEFAULT_MERCHANT_STATUS))}
    typed = {name: conform(seed[name], TABLES[name]) for name in TABLES}
    if check:
        breaks = rule_breaks(typed).collect()
        if breaks:
            raise SeedError("seed breaks table rules: " + ", ".join(
                f"{r['table_name']}.{r['rule']}={r['n']}" for r in breaks))
    base = Warehouse(spark, root).next_reset()
    for name, df in typed.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
    spark.createDataFrame([], ALL_SCHEMAS["load_log"]).write.mode("errorifexists").parquet(f"{base}/load_log.parquet")
    return Warehouse(spark, root)


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of every stored table and the load log."""
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in (*TABLES, "load_log")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_to_database(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       batch_size: int = 500) -> None:
    """Append rows to a relational table over JDBC, ``batch_size`` rows per statement batch.

    Spark's JDBC writer commits once per partition. Rows are partitioned by ``file_name`` (when
    present; the column is not written), so a file's rows are always committed together, though
    one partition may hold several files. Unlike the Parquet warehouse, a failure part way leaves
    earlier partitions committed.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = rows
    if "file_name" in rows.columns:
        out = rows.repartition("file_name").drop("file_name")
    out.write.jdbc(url, table, mode="append", properties=props)

"""Table rules checked before a write: types and lengths, primary keys, foreign keys, and the
settling of key clashes between files in processing order.

Parquet tables enforce no keys, so every rule is a query that runs before the append. Checks
work on whole batches: row flags are aggregated by file, keys are compared with the stored
tables through semi and anti joins (shuffled on the key, or broadcast when adaptive execution
measures one side as small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import too_long
from tillroll.schemas import TEXT_LIMITS
from tillroll.session import checkpoint_root, materialize, shuffle_partitions

TRANSACTION_LIMITS = {c: n for c, n in TEXT_LIMITS["transactions"].items() if c != "currency"}
CUSTOMER_LIMITS = dict(TEXT_LIMITS["customers"])


def type_violations(rows: DataFrame, row_no: str, limits: dict[str, int],
                    overflow_column: str | None = None, key: str | None = None) -> DataFrame:
    """One row per (file, row, column) whose value the stored type would reject.

    Rules: 'too_long' (text longer than its limit, trailing spaces ignored), 'overflow'
    (an amount too large for the money type) and 'null_key' (no value in the column ``key``).
    """
    checks = [F.when(too_long(F.col(c), n), F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")))
              for c, n in limits.items()]
    if overflow_column:
        checks.append(F.when(F.col(overflow_column), F.struct(F.lit("amount").alias("column_name"),
                                                              F.lit("overflow").alias("rule"))))
    if key:
        checks.append(F.when(F.col(key).isNull(), F.struct(F.lit(key).alias("column_name"), F.lit("null_key").alias("rule"))))
    return (rows.select("file_name", F.col(row_no).alias("row_no"),
                        F.explode(F.array_compact(F.array(*checks))).alias("v"))
            .select("file_name", "row_no", "v.column_name", "v.rule"))


def dealt_by_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows with a non-null key, divided by it over all shuffle partitions.

    A task holds all its keys in memory, in many times the size they are shuffled in, by which adaptive execution
    would merge partitions. It leaves a stated number of partitions as it is.
    """
    return rows.where(F.col(key).isNotNull()).repartition(shuffle_partitions(rows.sparkSession), key)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """(file_name, key_value) of non-null keys on more than one row of the same file."""
    return (dealt_by_key(rows.select("file_name", key), key).groupBy("file_name", key).count()
            .where(F.col("count") > 1).select("file_name", F.col(key).alias("key_value")))


def present_keys(values: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The distinct non-null ``values._k`` that exist as ``table.key``, as one ``_k`` column.

    The large table is semi-joined against the drop's distinct keys, which are drop-sized:
    adaptive execution broadcasts them when small, so the stored key column is scanned once and
    never shuffled or aggregated as a whole.
    """
    wanted = values.where(F.col("_k").isNotNull()).select("_k").distinct()
    return table.select(F.col(key).alias("_k")).join(wanted, "_k", "left_semi").distinct()


def stored_keys(rows: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """(file_name, key_value) of keys that already exist in the stored table."""
    batch = dealt_by_key(rows.select("file_name", F.col(key).alias("_k")), "_k").distinct()
    hits = present_keys(batch, stored, key)
    return batch.join(hits, "_k", "left_semi").select("file_name", F.col("_k").alias("key_value"))


def missing_parents(rows: DataFrame, row_no: str, column: str, parents: DataFrame,
                    parent_key: str) -> DataFrame:
    """(file_name, row_no, column_name, value) for non-null references without a parent row."""
    refs = rows.where(F.col(column).isNotNull()).select(
        "file_name", F.col(row_no).alias("row_no"), F.col(column).alias("_k"))
    found = present_keys(refs, parents, parent_key)
    return (refs.join(found, "_k", "left_anti")
            .select("file_name", "row_no", F.lit(column).alias("column_name"), F.col("_k").alias("value")))


def settle_key_clashes(spark: SparkSession, keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Decide, in processing order, which candidate files may load given their shared keys.

    ``candidates``: (file_name, feed, order_key) where ``order_key`` sorts files in processing
    order (a struct ending with the file name). ``keys``: distinct (file_name, feed, key).
    A file is accepted when none of its keys belongs to a file accepted before it; otherwise it
    is refused and its keys no longer count. This is a fixpoint over key groups, not a file loop
    on the driver: each round aggregates, per key, the earliest accepted and the earliest
    undecided file, and decides every file whose earlier neighbours are all decided. A round
    always decides the earliest undecided file, so the rounds are bounded by the longest chain
    of clashing files. Only a count of undecided files reaches the driver per round, and each
    round's small state (one row per file) is written out to cut the lineage.

    Returns (file_name, accepted, blocked_by): blocked_by names the earliest accepted file a
    refused file clashes with.
    """
    checkpoint_root(spark)
    all_keys = keys.join(candidates.select("file_name", "order_key"), "file_name")
    # Only keys held by two or more candidate files can make a file wait; every other file is
    # decided at once, and the rounds below run over the shared keys alone.
    shared = (all_keys.groupBy("feed", "key").agg(F.count(F.lit(1)).alias("_files"))
              .where(F.col("_files") > 1).drop("_files"))
    keyed = materialize(all_keys.join(shared, ["feed", "key"], "left_semi"))
    waiting = keyed.select("file_name").distinct()
    state = (candidates.join(waiting.withColumn("_waits", F.lit(True)), "file_name", "left")
             .select("file_name", "order_key",
                     F.when(F.col("_waits").isNull(), F.lit(True)).alias("accepted"),
                     F.lit(None).cast("string").alias("blocked_by")))
    state = materialize(state)
    undecided = state.where(F.col("accepted").isNull()).limit(1).count() > 0
    while undecided:
        k = keyed.join(state.select("file_name", "accepted"), "file_name")
        per_key = k.groupBy("feed", "key").agg(
            F.min(F.when(F.col("accepted"), F.col("order_key"))).alias("acc_min"),
            F.min(F.when(F.col("accepted").isNull(), F.col("order_key"))).alias("und_min"))
        open_keys = k.where(F.col("accepted").isNull()).join(per_key, ["feed", "key"])
        earlier_accepted = F.col("acc_min") < F.col("order_key")
        per_file = open_keys.groupBy("file_name").agg(
            F.max(F.coalesce(earlier_accepted, F.lit(False)).cast("int")).alias("blocked"),
            F.min(F.when(earlier_accepted, F.col("acc_min"))).alias("blocker"),
            F.min((F.col("acc_min").isNull() & (F.col("und_min") == F.col("order_key"))).cast("int"))
            .alias("free"))
        decided = (state.join(per_file, "file_name", "left")
                   .select("file_name", "order_key",
                           F.when(F.col("accepted").isNotNull(), F.col("accepted"))
                           .when(F.col("blocked") == 1, F.lit(False))
                           .when(F.coalesce(F.col("free"), F.lit(1)) == 1, F.lit(True))
                           .alias("accepted"),
                           F.when(F.col("accepted").isNotNull(), F.col("blocked_by"))
                           .when(F.col("blocked") == 1, F.col("blocker")["file_name"])
                           .alias("blocked_by")))
        state = materialize(decided)
        undecided = state.where(F.col("accepted").isNull()).limit(1).count() > 0
    return state.select("file_name", "accepted", "blocked_by")


def clashes_with_accepted(keys: DataFrame, order: DataFrame, accepted: DataFrame) -> DataFrame:
    """Files (any, candidate or not) having a key of an accepted file that comes before them.

    ``keys``: (file_name, feed, key); ``order``: (file_name, order_key); ``accepted``: file names.
    Returns (file_name, clashes_with).
    """
    acc_keys = (keys.join(accepted.select("file_name"), "file_name")
                .join(order, "file_name")
                .select("feed", "key", F.col("order_key").alias("acc_order")))
    mine = keys.join(order, "file_name")
    return (mine.join(acc_keys, ["feed", "key"])
            .where(F.col("acc_order") < F.col("order_key"))
            .groupBy("file_name").agg(F.min("acc_order").alias("_first"))
            .select("file_name", F.col("_first")["file_name"].alias("clashes_with")))

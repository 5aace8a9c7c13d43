"""Keeping landing folder, load log and stored tables in step: comparing them, and archiving processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.plans.analysis import differs
from tillroll.schemas import FEEDS
from tillroll.sources.feeds import ParsedDrop
from tillroll.sources.landing import feed_files, feed_of, read_landing_folder


def _stored_rows(rows: DataFrame, row_no: str, stored: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Per file: its clean rows, those whose key is stored, and those of them that differ from the stored row."""
    wanted = rows.where(F.col(key).isNotNull()).select(key).distinct()
    found = stored.select(*columns).join(wanted, key, "left_semi").dropDuplicates([key])
    joined = rows.alias("file").join(found.alias("stored"), F.col(f"file.{key}") == F.col(f"stored.{key}"), "left")
    known = F.col(f"stored.{key}").isNotNull()
    return joined.groupBy("file.file_name").agg(
        F.count(f"file.{row_no}").alias("rows_clean"), F.count_if(known).alias("rows_stored"),
        F.count_if(known & differs("file", "stored", [c for c in columns if c != key])).alias("rows_changed"))


def reconcile_loads(landing: DataFrame, load_log: DataFrame, transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per file in the landing folder or the load log, how its rows and log lines agree with the stored tables.

    ``finding`` is, for logged files, file_gone, rows_missing, rows_changed or matches; for others, log_missing if rows of theirs are
    stored, else not_loaded. Only the stored rows with keys of the landing files are compared.
    """
    drop = ParsedDrop(landing)
    rows = _stored_rows(C.clean_transactions(drop.tx_values), "record_no", transactions, FEEDS["transactions"]["columns"], "transaction_id").unionByName(
        _stored_rows(C.clean_customers(drop.cu_values), "element_no", customers, FEEDS["customers"]["columns"], "customer_id"))
    present = feed_files(landing).select("file_name", F.lit(True).alias("present"))
    lines = load_log.groupBy("file_name").agg(F.count(F.lit(1)).alias("log_lines"))
    counts = ("log_lines", "rows_clean", "rows_stored", "rows_changed")
    files = present.join(lines, "file_name", "full").join(rows, "file_name", "left").fillna(0, list(counts))
    finding = (F.when(F.col("log_lines") == 0, F.when(F.col("rows_stored") > 0, "log_missing").otherwise("not_loaded"))
               .when(F.col("present").isNull(), "file_gone")
               .when((F.col("rows_clean") == 0) | (F.col("rows_stored") < F.col("rows_clean")), "rows_missing")
               .when(F.col("rows_changed") > 0, "rows_changed").otherwise("matches"))
    return files.select("file_name", *counts, finding.alias("finding"))


def archive_processed_files(spark: SparkSession, landing: str, archive: str, load_log: DataFrame) -> DataFrame:
    """Move the feed files that the load log names from the landing to the archive folder; returns where every feed file is now.

    Each file moves by a rename, so at any moment it is in one of the two folders, and a run that was stopped is finished by the next.
    Both folders must lie in one file system. If the archive has a file of that name already, the file stays where it is. Only the names
    of other files are read. The result has the files of this drop: file_name, folder, byte_size and content_sha256.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(landing), hadoop.Path(archive)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [(status.getPath().getName(),) for status in files.listStatus(source) if status.isFile()]
    drop = spark.createDataFrame(names, "file_name string").where(feed_of(F.col("file_name")).isNotNull())
    files.mkdirs(target)
    for row in drop.join(load_log, "file_name", "left_semi").collect():
        moved = hadoop.Path(target, row["file_name"])
        if not files.exists(moved):
            files.rename(hadoop.Path(source, row["file_name"]), moved)
    now = [read_landing_folder(spark, path).select(
        "file_name", F.lit(folder).alias("folder"), F.octet_length("content").cast("bigint").alias("byte_size"), F.sha2("content", 256).alias("content_sha256"))
        for path, folder in ((landing, "landing"), (archive, "archive"))]
    return now[0].unionByName(now[1]).join(drop, "file_name", "left_semi")

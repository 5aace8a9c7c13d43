"""The landing folder: vendor files as rows of (file_name, modified_at, content), and its manifest.

A landing folder is flat. Transaction files match ``transactions_*.csv`` and customer files
``customers_*.json`` (case-sensitive); anything else is left alone. Files are processed by feed
and in code point order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_positions
from tillroll.schemas import FEED_ORDER, FEEDS, LANDING_FILES


def read_landing_folder(spark: SparkSession, path: str, pattern: str = "{transactions_*.csv,customers_*.json}") -> DataFrame:
    """Read the feed files of a flat landing folder into (file_name, modified_at, content) rows; others stay unread.

    Spark's ``binaryFile`` source reads the contents on the executors. It leaves out zero-byte
    files, so those are added from a metadata-only listing of the folder (names and times only).
    A folder that does not exist holds no files.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], LANDING_FILES)
    read = (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
            .option("pathGlobFilter", pattern).load(path)
            .select(F.regexp_extract("path", r"[^/]+$", 0).alias("file_name"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                    F.col("content")))
    empty = []
    for status in fs.listStatus(hpath):
        if status.isFile() and status.getLen() == 0:
            empty.append((status.getPath().getName(), status.getModificationTime()))
    if not empty:
        return read
    zero = (spark.createDataFrame(empty, "file_name string, millis long")
            .select("file_name", F.timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"),
                    F.lit(b"").cast("binary").alias("content")))
    return read.unionByName(zero)


def feed_of(file_name) -> F.Column:
    """The feed a file name belongs to ('transactions', 'customers'), or null."""
    out = F.lit(None).cast("string")
    for feed in reversed(FEED_ORDER):
        out = F.when(file_name.rlike(FEEDS[feed]["pattern"]), F.lit(feed)).otherwise(out)
    return out


def feed_files(landing: DataFrame) -> DataFrame:
    """Landing rows of feed files, with their feed and byte size (contents kept)."""
    return (landing.withColumn("feed", feed_of(F.col("file_name")))
            .where(F.col("feed").isNotNull())
            .withColumn("byte_size", F.octet_length("content").cast("bigint")))


def landing_manifest(landing: DataFrame) -> DataFrame:
    """One row per feed file: name, feed, byte size, arrival time and place within its feed."""
    files = feed_files(landing).select("file_name", "feed", "byte_size", "modified_at")
    return with_positions(files, [F.col("file_name").asc()], group=["feed"]).select(
        "file_name", "feed", "byte_size", "modified_at", "position")

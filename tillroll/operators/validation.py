"""Structural checks of whole feed files, one verdict row per file for many files at once.

Each check judges a file as a whole: its column count against the feed contract's seven, whether
it holds any row, and whether its first column (by position, whatever its name) has nulls. The
checks read the per-file rows produced by the feed scanners, so every figure is computed inside
the file's own row and no per-file job is started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import feed_columns
from tillroll.sources.csv_feed import parse_csv_files, split_fields
from tillroll.sources.landing import feed_files
from tillroll.sources.json_feed import parse_json_files

def csv_structure(parsed: DataFrame) -> DataFrame:
    """Per CSV file: readable, column_count, row_count, key_column and null_keys."""
    def first_is_null(record):
        return split_fields(record)[0].isNull()

    return parsed.select(
        "file_name", "readable",
        F.size("header").cast("int").alias("column_count"),
        F.col("record_count").alias("row_count"),
        F.col("header")[0].alias("key_column"),
        F.size(F.filter("data", first_is_null)).cast("bigint").alias("null_keys"),
        F.col("header").alias("columns"))


def json_structure(parsed: DataFrame) -> DataFrame:
    """Per JSON file: readable, column_count, row_count, key_column and null_keys."""
    key = F.try_element_at(F.col("keys"), F.lit(1))

    def missing(element):
        return F.try_element_at(F.from_json(element, "map<string,string>"), key).isNull()

    return parsed.select(
        "file_name", "readable",
        F.size("keys").cast("int").alias("column_count"),
        F.col("element_count").alias("row_count"),
        key.alias("key_column"),
        F.when(key.isNull(), F.lit(0)).otherwise(F.size(F.filter("elements", missing)))
        .cast("bigint").alias("null_keys"),
        F.col("keys").alias("columns"))


def file_structure(landing: DataFrame) -> DataFrame:
    """Structure of every feed file: file_name, feed, readable, column_count, row_count,
    key_column, null_keys and columns (header fields or JSON keys)."""
    files = feed_files(landing).select("file_name", "feed", "content")
    csv = csv_structure(parse_csv_files(files.where(F.col("feed") == "transactions")))
    js = json_structure(parse_json_files(files.where(F.col("feed") == "customers")))
    return (csv.withColumn("feed", F.lit("transactions"))
            .unionByName(js.withColumn("feed", F.lit("customers"))))


def check_column_count(structure: DataFrame, expected: int | None = None) -> DataFrame:
    readable = structure.where(F.col("readable"))
    n = F.lit(expected if expected is not None else 7)
    return readable.select("file_name", "column_count", (F.col("column_count") == n).alias("passed"))


def check_non_empty(structure: DataFrame) -> DataFrame:
    return structure.where(F.col("readable")).select(
        "file_name", "row_count", (F.col("row_count") > 0).alias("passed"))


def check_null_key(structure: DataFrame) -> DataFrame:
    return structure.where(F.col("readable")).select(
        "file_name", "key_column", "null_keys", (F.col("null_keys") == 0).alias("passed"))


def validate_batches(structure: DataFrame, contracts: dict[str, str] | None = None,
                     accepted_widths: dict[str, list[int]] | None = None) -> DataFrame:
    """Verdict per readable feed file under its named contract: the first failing check wins.

    ``contracts`` maps each feed to the contract name it is judged by; an unknown contract name
    raises ``ValueError``. ``accepted_widths`` optionally allows other column counts per feed.
    """
    contracts = contracts or {"transactions": "transactions", "customers": "customers"}
    widths = {feed: [len(feed_columns(name))] for feed, name in contracts.items()}
    for feed, extra in (accepted_widths or {}).items():
        widths[feed] = sorted(set(widths.get(feed, []) + list(extra)))
    width_ok = F.lit(False)
    for feed, allowed in widths.items():
        width_ok = width_ok | ((F.col("feed") == feed) & F.col("column_count").isin(allowed))
    reason = (F.when(~width_ok, F.lit("column_count"))
              .when(F.col("row_count") == 0, F.lit("empty"))
              .when(F.col("null_keys") > 0, F.lit("null_key")))
    return (structure.where(F.col("readable"))
            .select("file_name", "feed", reason.alias("reason"))
            .select("file_name", "feed", F.col("reason").isNull().alias("passed"), "reason"))

"""Cleaning of feed rows: typed, normalised values, with the per-row flags that decide files.

Transaction records: times parse to zone-less timestamps (an unparseable non-null value fails the
whole file), amounts coerce to money (junk becomes null and drops the row; an oversized number
fails the file), status and payment method are lower-cased and stripped, and records missing a
transaction id, merchant id or amount are dropped. Ids are copied as read, never stripped.

Customer rows: the creation time keeps its calendar date, email and names are stripped, the
country is upper-cased and stripped; no row is dropped and no email is validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_timestamp_text
from tillroll.functions.money import coerce_amount_text
from tillroll.functions.text import lower_strip, sanitize, strip_ws, upper_strip
from tillroll.schemas import FEEDS
from tillroll.sources.csv_feed import column_of
from tillroll.sources.json_feed import value_of

TRANSACTION_COLUMNS = FEEDS["transactions"]["columns"]
CUSTOMER_COLUMNS = FEEDS["customers"]["columns"]


def map_header(header, aliases: dict[str, str] | None):
    """Header names after renaming aliases (e.g. the drifted layout's ``id`` -> ``transaction_id``)."""
    if not aliases:
        return header
    def rename(name):
        out = name
        for old, new in aliases.items():
            out = F.when(name == F.lit(old), F.lit(new)).otherwise(out)
        return out
    return F.transform(header, rename)


def has_columns(names, required: list[str]):
    """True when every required name is among ``names``."""
    return F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains(names, c))


def transaction_values(records: DataFrame, aliases: dict[str, str] | None = None,
                       keep_currency: bool = False) -> DataFrame:
    """Typed, normalised transaction records with row flags, before any row is dropped.

    Output: file_name, record_no, the seven contract columns (typed), currency_text (with
    ``keep_currency``), has_all_columns (and no others), unparseable, overflow, incomplete.
    """
    # The drifted layout has eight columns; files of seven need the contract's own names.
    header = F.when(F.size("header") == len(TRANSACTION_COLUMNS) + 1, map_header(F.col("header"), aliases)).otherwise(F.col("header"))
    wanted = F.size(header) == len(TRANSACTION_COLUMNS)
    if aliases:
        wanted = wanted | ((F.size(header) == len(TRANSACTION_COLUMNS) + 1) & has_columns(header, [*TRANSACTION_COLUMNS, "currency"]))
    names = TRANSACTION_COLUMNS + (["currency"] if keep_currency else [])
    raw = records.select(
        "file_name", "record_no",
        *[column_of(header, F.col("fields"), c).alias(f"_raw_{c}") for c in names],
        (wanted & has_columns(header, TRANSACTION_COLUMNS)).alias("has_all_columns"),
        F.size(header).alias("column_count"),
        has_columns(header, names).alias("has_layout_columns"))
    ts, unparseable = parse_timestamp_text(F.col("_raw_transaction_date"))
    amount, overflow = coerce_amount_text(F.col("_raw_amount"))
    cols = [
        "file_name", "record_no",
        F.col("_raw_transaction_id").alias("transaction_id"),
        F.col("_raw_merchant_id").alias("merchant_id"),
        F.col("_raw_customer_id").alias("customer_id"),
        amount.alias("amount"),
        ts.alias("transaction_date"),
        lower_strip(F.col("_raw_status")).alias("status"),
        lower_strip(F.col("_raw_payment_method")).alias("payment_method"),
        "has_all_columns", "column_count", "has_layout_columns",
        unparseable.alias("unparseable"),
        overflow.alias("overflow"),
    ]
    if keep_currency:
        cols.append(upper_strip(F.col("_raw_currency")).alias("currency_text"))
    out = raw.select(*cols)
    incomplete = (F.col("transaction_id").isNull() | F.col("merchant_id").isNull()
                  | (F.col("amount").isNull() & ~F.col("overflow")))
    return out.withColumn("incomplete", incomplete)


def clean_transactions(values: DataFrame) -> DataFrame:
    """Kept transaction records of files that parse: no unparseable time, no overflowing amount."""
    bad_files = (values.where(F.col("unparseable") | (F.col("overflow") & ~F.col("incomplete")))
                 .select("file_name").distinct())
    kept = values.where(F.col("has_all_columns") & ~F.col("incomplete"))
    return (kept.join(bad_files, "file_name", "left_anti")
            .select("file_name", "record_no", *TRANSACTION_COLUMNS))


def drop_incomplete_counts(values: DataFrame) -> DataFrame:
    """Per transaction file with the needed columns: rows in, rows kept and rows dropped."""
    return (values.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows_in"),
                 F.count_if(~F.col("incomplete")).alias("rows_kept"),
                 F.count_if(F.col("incomplete")).alias("rows_dropped")))


def customer_values(rows: DataFrame) -> DataFrame:
    """Typed, normalised customer rows with flags: file_name, element_no, the seven contract
    columns, has_all_columns, has_created_at and unparseable."""
    raw = rows.select(
        "file_name", "element_no",
        *[value_of(F.col("keys"), F.col("values"), c).alias(f"_raw_{c}") for c in CUSTOMER_COLUMNS],
        has_columns(F.col("keys"), CUSTOMER_COLUMNS).alias("has_all_columns"),
        F.array_contains(F.col("keys"), "created_at").alias("has_created_at"))
    ts, unparseable = parse_timestamp_text(F.col("_raw_created_at"))
    return raw.select(
        "file_name", "element_no",
        F.col("_raw_customer_id").alias("customer_id"),
        F.col("_raw_merchant_id").alias("merchant_id"),
        strip_ws(F.col("_raw_email")).alias("email"),
        strip_ws(F.col("_raw_first_name")).alias("first_name"),
        strip_ws(F.col("_raw_last_name")).alias("last_name"),
        upper_strip(F.col("_raw_country")).alias("country"),
        F.to_date(ts).alias("created_at"),
        "has_all_columns", "has_created_at",
        unparseable.alias("unparseable"))


def clean_customers(values: DataFrame) -> DataFrame:
    """Cleaned rows of customer files that have created_at and no unparseable value."""
    bad_files = values.where(F.col("unparseable")).select("file_name").distinct()
    return (values.where(F.col("has_created_at"))
            .join(bad_files, "file_name", "left_anti")
            .select("file_name", "element_no", *CUSTOMER_COLUMNS))


def sanitize_text(df: DataFrame, columns: list[str], max_length: int = 200) -> DataFrame:
    """Strip surrounding white space from text columns and cut them to ``max_length`` characters.

    Columns of other types become text as they are, without stripping or cutting. Nulls stay null.
    """
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
        elif types[c] == "string":
            out.append(sanitize(F.col(c), max_length).alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)

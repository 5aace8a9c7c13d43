"""Reading the transaction CSV feed as text, one file per row, each under its own header.

Vendors send files with different headers, so a single Spark CSV read (which binds every file to
one schema by position) would put values in the wrong columns. Instead each file's content is
split into records and fields with JVM regular expressions, inside the file's own row:

* records end at LF or CRLF outside double quotes; blank lines are skipped;
* a quoted field may hold commas, line breaks and doubled quotes;
* the first record is the header; a shorter record is padded with nulls, and a record longer
  than the header makes the file unreadable, as does a zero-byte file or an unclosed quote;
* values equal to one of the CSV missing-value tokens become null; everything else stays text.

All parsing stays in Spark expressions (no Python UDF); one file is one row, so files are spread
over tasks and a file is never split. ``csv_folder`` reads files that are too large for a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import null_tokens_to_null

# A quoted field, up to the next comma or line end; it can hold both, and "" is a quote. A quote that is not a field's first
# character is text, and so is what follows a closing quote. Without a closing quote the field runs to the end of the file.
QUOTED = r'"(?:[^"]++|"")*+(?:"{rest}|\z)'
# Text within a record: lines end at LF or CRLF only, not at a CR alone.
REST = r"(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_FIELD = f'(?:{QUOTED.format(rest=REST)}|(?!"){REST})'
# A record has at least one character, so blank lines are none.
RECORD = rf"(?=[^\r\n]|\r(?!\n)){RECORD_FIELD}(?:,{RECORD_FIELD})*+"
# Records are matched with a comma put in front, so every field (empty ones included) starts at a comma.
FIELD = f',({QUOTED.format(rest="[^,]*+")}|(?!")[^,]*+)'
UNCLOSED = r'^"(?:[^"]++|"")*+\z'


def _unquote(field: Column) -> Column:
    quoted = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'
    inner = F.regexp_replace(F.regexp_extract(field, quoted, 1), '""', '"')
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def raw_fields(record: Column) -> Column:
    """A record's fields as written (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def split_fields(record: Column) -> Column:
    """A record's fields, unquoted, with CSV null tokens turned into nulls."""
    raw = raw_fields(record)
    return F.transform(raw, lambda f: null_tokens_to_null(_unquote(f)))


def padded(header: Column, fields: Column) -> Column:
    """A record's fields with a null for every column that a short record lacks."""
    missing = F.greatest(F.size(header) - F.size(fields), F.lit(0))
    return F.concat(fields, F.array_repeat(F.lit(None).cast("string"), missing))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Per file: header, raw data records and readability.

    Input: rows with ``file_name`` and ``content`` (bytes). Output columns: file_name, readable,
    header (array<string>), data (array<string> of raw records), record_count. Fields of the data
    records are split later, one record per row (``csv_records``). A file that isn't UTF-8 is unreadable.
    """
    text = F.regexp_replace(F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", "")
    last = F.try_element_at(F.col("_records"), F.lit(-1))
    records = (files
               .select("file_name", "content", text.alias("_text"))
               .select("file_name", "content", F.regexp_extract_all(F.col("_text"), F.lit(RECORD), 0).alias("_records"))
               .withColumn("_balanced", ~F.exists(raw_fields(last), lambda f: f.rlike(UNCLOSED))))
    with_header = records.select(
        "file_name", "content", "_balanced", "_records",
        F.when(F.size("_records") > 0, split_fields(F.col("_records")[0])).alias("header"),
        F.when(F.size("_records") > 0, F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))))
        .alias("_data"))
    n = F.size("header")
    long_record = F.exists("_data", lambda r: F.size(raw_fields(r)) > n)
    readable = (F.octet_length("content") > 0) & F.col("_balanced") & (F.size("_records") > 0) & ~long_record
    return (with_header
            .withColumn("readable", F.coalesce(readable, F.lit(False)))
            .select("file_name", "readable",
                    F.when(F.col("readable"), F.col("header")).alias("header"),
                    F.when(F.col("readable"), F.col("_data")).alias("data"),
                    F.when(F.col("readable"), F.size("_data").cast("bigint")).alias("record_count")))


def csv_records(parsed: DataFrame) -> DataFrame:
    """One row per data record of a readable file: file_name, record_no, header, fields.

    Fields are aligned with the header; a short record is padded with nulls. Unreadable files
    carry no data array, so exploding gives them no rows without a separate filter.
    """
    rows = parsed.select("file_name", "header", F.posexplode("data").alias("_pos", "_record"))
    split = rows.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("record_no"), "header",
                        split_fields(F.col("_record")).alias("_fields"))
    return split.select("file_name", "record_no", "header", padded(F.col("header"), F.col("_fields")).alias("fields"))


def column_of(header: Column, fields: Column, name: str) -> Column:
    """The value of column ``name`` (first header field with that name), or null if absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))

"""Reading transaction files of any size from a landing folder.

Spark's CSV reader streams through each file and finds its records, so no file has to fit in memory or in one row. Every record is kept as
it is written, with its place in the file, and then split under its file's own header by the same rules as small files
(see ``csv_feed``). A file with a character that isn't UTF-8 is unreadable, and so is one that holds U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize
from tillroll.sources.csv_feed import UNCLOSED, padded, raw_fields, split_fields

STRUCTURE = ["file_name", "readable", "column_count", "row_count", "key_column", "null_keys", "columns"]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the folder's transaction files: file_name, id (rising within a file without gaps) and the record's text."""
    # With one expected column, Spark hands over all records of several fields as they are; the others have a single value.
    options = {"multiLine": True, "escape": '"', "columnNameOfCorruptRecord": "record", "emptyValue": "", "nullValue": "﷐",
               "pathGlobFilter": "transactions_*.csv"}
    lines = spark.read.schema("single string, record string").options(**options).csv(folder)
    quoted = F.concat(F.lit('"'), F.replace("single", F.lit('"'), F.lit('""')), F.lit('"'))
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("id"),
                        F.coalesce("record", quoted).alias("record"))


def read_csv_folder(spark: SparkSession, folder: str, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The structure of the transaction files in ``names``, empty ones included, and the records of those that can be read."""
    stored = materialize(read_records(spark, folder).join(names.select("file_name"), "file_name", "left_semi"), "zstd")
    heads = stored.groupBy("file_name").agg(F.min("id").alias("first"), F.min_by("record", "id").alias("head"))
    heads = heads.select("file_name", "first", split_fields(F.col("head")).alias("header"))
    rows = stored.join(heads, "file_name").select("file_name", (F.col("id") - F.col("first")).alias("record_no"), "header", "record")
    fields = raw_fields(F.col("record"))
    broken = (F.size(fields) > F.size("header")) | F.exists(fields, lambda f: f.rlike(UNCLOSED)) | F.col("record").contains("�")
    data = F.col("record_no") > 0
    found = materialize(rows.groupBy("file_name").agg(
        (~F.max(broken)).alias("readable"), F.first("header").alias("columns"), F.count_if(data).alias("row_count"),
        F.count_if(data & split_fields(F.col("record"))[0].isNull()).alias("null_keys")))
    structure = (names.select("file_name").join(found, "file_name", "left").withColumn("readable", F.coalesce("readable", F.lit(False)))
                 .withColumn("columns", F.when(F.col("readable"), F.col("columns")))
                 .withColumns({"column_count": F.size("columns").cast("int"), "key_column": F.col("columns")[0]}))
    records = (rows.where(data).join(found.where("readable").select("file_name"), "file_name", "left_semi")
               .select("file_name", "record_no", "header", padded(F.col("header"), split_fields(F.col("record"))).alias("fields")))
    return structure.select(*STRUCTURE), records

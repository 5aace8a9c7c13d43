"""Both feeds of a landing drop, parsed once and checkpointed for every later check.

Parsing splits whole files with regular expressions. Checkpointing the per-file parse and the
per-row typed values cuts the lineage there, so filters on typed columns do not re-run the parse
and a lost executor re-reads durable files instead of re-parsing the drop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.operators.validation import csv_structure, json_structure
from tillroll.session import materialize
from tillroll.sources.csv_feed import csv_records, parse_csv_files
from tillroll.sources.csv_folder import read_csv_folder
from tillroll.sources.json_feed import json_rows, parse_json_files
from tillroll.sources.landing import feed_files, read_landing_folder


class ParsedDrop:
    """Parsed landing files: per-file structure, CSV records, JSON rows and typed values."""

    def __init__(self, landing: DataFrame, header_aliases: dict[str, str] | None = None,
                 keep_currency: bool = False, exclude: DataFrame | None = None):
        files = feed_files(landing).select("file_name", "feed", "modified_at", "content")
        if exclude is not None:
            files = files.join(exclude.select("file_name"), "file_name", "left_anti")
        # Parsing costs CPU, not bytes: spread files over the cores by name, one task per file up
        # to the cluster's parallelism. The partition count is explicit so that adaptive execution
        # does not merge the byte-small partitions again; counting names reads no contents.
        parallelism = landing.sparkSession.sparkContext.defaultParallelism
        n_files = files.select("file_name").count()
        self.files = files.repartition(max(1, min(parallelism, n_files)), "file_name")
        self.header_aliases = header_aliases
        self.keep_currency = keep_currency

    @cached_property
    def csv_files(self) -> DataFrame:
        return materialize(parse_csv_files(self.files.where(F.col("feed") == "transactions")))

    @cached_property
    def json_files(self) -> DataFrame:
        return materialize(parse_json_files(self.files.where(F.col("feed") == "customers")))

    @cached_property
    def structure(self) -> DataFrame:
        csv = csv_structure(self.csv_files).withColumn("feed", F.lit("transactions"))
        js = json_structure(self.json_files).withColumn("feed", F.lit("customers"))
        return csv.unionByName(js)

    @cached_property
    def csv_records(self) -> DataFrame:
        return csv_records(self.csv_files)

    @cached_property
    def json_rows(self) -> DataFrame:
        return json_rows(self.json_files)

    @cached_property
    def tx_values(self) -> DataFrame:
        return materialize(C.transaction_values(self.csv_records, self.header_aliases, self.keep_currency))

    @cached_property
    def cu_values(self) -> DataFrame:
        return materialize(C.customer_values(self.json_rows))


class FolderDrop(ParsedDrop):
    """A landing drop whose transaction files, of any size, are read where they lie; only customer files are loaded as rows."""

    def __init__(self, landing: DataFrame, folder: str, header_aliases: dict[str, str] | None = None,
                 keep_currency: bool = False, exclude: DataFrame | None = None):
        spark = landing.sparkSession
        super().__init__(read_landing_folder(spark, folder, "customers_*.json"), header_aliases, keep_currency, exclude)
        names = feed_files(landing).where(F.col("feed") == "transactions").select("file_name")
        if exclude is not None:
            names = names.join(exclude.select("file_name"), "file_name", "left_anti")
        self.csv_structure, self.records = read_csv_folder(spark, folder, names)

    @cached_property
    def structure(self) -> DataFrame:
        return (self.csv_structure.withColumn("feed", F.lit("transactions"))
                .unionByName(json_structure(self.json_files).withColumn("feed", F.lit("customers"))))

    @cached_property
    def csv_records(self) -> DataFrame:
        return self.records

"""Reading the stored tables, and the warehouse that ingestion appends to.

A warehouse is a folder of four typed tables plus the load log. Base tables may live in another,
read-only folder (for example a snapshot or the seed); everything a load appends goes under the
warehouse's own folder as one ``load_id=<run id>`` partition per run and table. Reading a table
unions the base rows with the committed appended partitions, so an append never rewrites or copies
existing data and a failed write (an uncommitted partition) is never read.

A reset starts a new generation under ``<root>/resets/<number>``, with its own base tables, appended loads
and run records. The newest complete one is the warehouse; nothing is deleted to reset. A generation can hold its
transactions and refunds divided by day (see ``plans.compaction``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import LANDING_FILES, LOAD_LOG, TABLES

ALL_SCHEMAS: dict[str, T.StructType] = {**TABLES, "load_log": LOAD_LOG, "landing_files": LANDING_FILES}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types; missing columns become null."""
    cols = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from a folder of ``<name>.parquet`` tables, cast to its schema."""
    return conform(spark.read.parquet(table_path(folder, name)), ALL_SCHEMAS[name])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (any scheme Spark can read)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order; none when the folder is missing."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(status.getPath().toString() for status in found or ())


def write_by_day(rows: DataFrame, folder: str, name: str, buckets: int) -> None:
    """Store a table with a column ``day`` as ``<folder>/<name>.parquet``, one file for each day and bucket of transaction ids."""
    place = F.pmod(F.hash("transaction_id"), F.lit(buckets))
    (rows.repartition("day", place).write.mode("errorifexists").format("parquet").option("path", table_path(folder, name))
     .partitionBy("day").bucketBy(buckets, "transaction_id").sortBy("transaction_id").saveAsTable(_catalog_name(folder, name)))
    spark = rows.sparkSession
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/{name}-buckets.parquet")


def _catalog_name(folder: str, name: str) -> str:
    """The name under which Spark's catalog knows a bucketed table; buckets are only known there, not from the files."""
    return f"{name}_by_day_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def read_by_day(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table written by ``write_by_day``, with its column ``day``; None if it isn't stored that way."""
    if not _exists(spark, f"{folder}/{name}-buckets.parquet/_SUCCESS"):
        return None
    known = _catalog_name(folder, name)
    if not spark.catalog.tableExists(known):
        buckets = spark.read.parquet(f"{folder}/{name}-buckets.parquet").first()["buckets"]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALL_SCHEMAS[name].fields)
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {known} ({columns}, day date) USING parquet PARTITIONED BY (day)
                      CLUSTERED BY (transaction_id) SORTED BY (transaction_id) INTO {buckets} BUCKETS LOCATION '{table_path(folder, name)}'""")
        spark.catalog.recoverPartitions(known)
    return spark.table(known)


class Warehouse:
    """The stored tables: optional read-only base tables plus appended load partitions.

    ``root`` holds appended partitions (``<root>/<table>/load_id=<run>/``) and run records.
    ``base`` is a folder of ``<table>.parquet`` tables read as the starting state; when it is
    None the warehouse starts from the tables written under ``<root>/base``. After a reset, the
    reset's tables are the starting state and ``base`` is no longer read.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.folder = root.rstrip("/")
        resets = _matching(spark, f"{self.folder}/resets/*/base/load_log.parquet/_SUCCESS")
        self.root = resets[-1].removesuffix("/base/load_log.parquet/_SUCCESS") if resets else self.folder
        self.base = base.rstrip("/") if base and not resets else self.root + "/base"

    def next_reset(self) -> str:
        """Folder for the base tables of a new generation. Its load log has to be written last, which makes it current."""
        begun = _matching(self.spark, f"{self.folder}/resets/*")
        number = int(begun[-1].rsplit("/", 1)[1]) + 1 if begun else 1
        return f"{self.folder}/resets/{number:09d}/base"

    def appended_path(self, name: str) -> str:
        return f"{self.root}/appended/{name}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def exists(self, path: str) -> bool:
        return _exists(self.spark, path)

    def committed(self, pattern: str) -> list[str]:
        """Folders matching a pattern whose write finished: Spark then leaves a ``_SUCCESS`` marker."""
        return [p.removesuffix("/_SUCCESS") for p in _matching(self.spark, pattern + "/_SUCCESS")]

    def recorded_outcomes(self, run: str) -> list[str]:
        """Folders with the outcomes of a run, or of all runs whose id matches a pattern; unfinished attempts are left out."""
        return self.committed(f"{self.run_path(run)}/outcomes/attempt-*")

    def base_table(self, name: str) -> DataFrame:
        schema = ALL_SCHEMAS[name]
        path = table_path(self.base, name)
        if name == "load_log" and not self.exists(path):
            return self.spark.createDataFrame([], schema)
        divided = read_by_day(self.spark, self.base, name) if name in ("transactions", "refunds") else None
        return conform(self.spark.read.parquet(path) if divided is None else divided, schema)

    def appended(self, name: str) -> DataFrame | None:
        """Rows appended by committed loads, or None when nothing was appended yet."""
        path = self.appended_path(name)
        committed = self.committed(f"{path}/load_id=*")
        if not committed:
            return None
        df = self.spark.read.option("basePath", path).parquet(*committed)
        return conform(df, ALL_SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        """The current rows of a table: base rows plus every committed appended load."""
        base = self.base_table(name)
        extra = self.appended(name)
        return base if extra is None else base.unionByName(extra)

    def tables(self) -> dict[str, DataFrame]:
        """All current tables by name, the load log included."""
        return {name: self.table(name) for name in (*TABLES, "load_log")}

    def by_day(self, name: str) -> DataFrame:
        """Transactions or refunds with the ``day`` under which they are stored, by which Spark can leave other days unread.

        Rows loaded since the tables were last divided by day have the transaction's own day, or null where only a join would tell.
        """
        divided = read_by_day(self.spark, self.base, name)
        extra = self.appended(name)
        if divided is None:
            divided, extra = self.table(name).limit(0).withColumn("day", F.lit(None).cast("date")), self.table(name)
        if extra is None:
            return divided
        day = F.to_date("transaction_date") if name == "transactions" else F.lit(None).cast("date")
        return divided.unionByName(extra.withColumn("day", day))

    def committed_load(self, name: str, load_id: str) -> str | None:
        """The committed attempt folder of a load, if one exists."""
        done = self.committed(f"{self.appended_path(name)}/load_id={load_id}.*")
        return done[0] if done else None

    def append(self, name: str, df: DataFrame, load_id: str) -> str:
        """Append rows as one partition of the table; idempotent per ``load_id``.

        Each attempt writes a fresh folder, and Spark's commit protocol makes it appear whole
        or not at all (readers skip folders without ``_SUCCESS``). A rerun of the same load
        after a stop returns the committed attempt instead of writing the rows again.
        """
        done = self.committed_load(name, load_id)
        if done:
            return done
        path = f"{self.appended_path(name)}/load_id={load_id}.{uuid.uuid4().hex[:8]}"
        conform(df, ALL_SCHEMAS[name]).write.mode("errorifexists").parquet(path)
        return path

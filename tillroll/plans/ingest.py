"""The ingestion run: landing files in, whole files appended, one outcome per file out.

A run judges every feed file of a landing drop in processing order (by default transaction files
by name, then customer files by name), each against the stored tables as left by the files
before it:

* ``failed``  - the file cannot be read;
* ``skipped`` - it fails the structural validation (column count, empty, null first column);
* ``failed``  - a contract column is missing, a time does not parse, a value breaks a stored
  type (too long, amount too large), a key repeats in the file, a key already exists in the table
  or in a file loaded earlier in the run, or a reference has no parent row;
* ``loaded``  - otherwise: its cleaned rows are appended.

Everything is judged with set operations over all files at once. Only the decision of which of
several clashing files loads first depends on order, and it is settled by a fixpoint over key
groups (see ``settle_key_clashes``). The judgement is recorded before any row is written, so a
run that stops part way and is started again with the same run id keeps its outcomes, finds
committed appends already in place, and writes only what is missing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.operators import constraints as K
from tillroll.operators.validation import validate_batches
from tillroll.plans.reports import publish_names
from tillroll.schemas import DEFAULT_CURRENCY, DRIFTED_HEADER_ALIASES, FEEDS, TEXT_LIMITS
from tillroll.functions.text import too_long as text_too_long
from tillroll.session import checkpoint_root, materialize
from tillroll.sources.feeds import FolderDrop, ParsedDrop
from tillroll.sources.landing import feed_files
from tillroll.sources.tables import ALL_SCHEMAS, Warehouse

# Reasons a file is not loaded, in the order they are reported (the first that applies wins).
REASON_ORDER = ["unreadable", "column_count", "empty", "null_key", "missing_column", "unparseable_time",
                "bad_value", "repeated_key", "stored_key", "clashing_file", "unknown_parent"]
SKIP_REASONS = ["column_count", "empty", "null_key"]

OUTCOME_COLUMNS = ["file_name", "feed", "outcome", "rows_loaded"]


@dataclass
class IngestOptions:
    """How a run orders and reads files.

    ``order``: 'feeds' processes whole feeds in ``feed_order``; 'arrival' interleaves feeds by
    arrival time, then name. ``skip_ledgered`` gives files already in the load log the outcome
    'already_loaded' without reading them. ``header_aliases`` renames transaction header columns
    and lets files with the seven contract columns plus ``currency`` load, keeping their currency.
    """

    order: str = "feeds"
    feed_order: list[str] = field(default_factory=lambda: ["transactions", "customers"])
    skip_ledgered: bool = False
    header_aliases: dict[str, str] | None = None

    @property
    def keep_currency(self) -> bool:
        return bool(self.header_aliases)


STANDARD = IngestOptions()
RESUMING = IngestOptions(feed_order=["customers", "transactions"], skip_ledgered=True)
WITH_ALIASES = IngestOptions(header_aliases=dict(DRIFTED_HEADER_ALIASES))
ARRIVAL = IngestOptions(order="arrival")


class Judgement:
    """Every intermediate result of judging one landing drop against the stored tables.

    ``tables`` holds the stored merchants, customers and transactions (and load_log when files
    already in it are skipped). The parsed files and typed rows are checkpointed once, because
    every check reads them; the checks themselves are lazy DataFrames. With ``folder``, the folder that
    ``landing`` lists, transaction files of any size are read from there.
    """

    def __init__(self, spark: SparkSession, landing: DataFrame, tables: dict[str, DataFrame],
                 options: IngestOptions = STANDARD, folder: str | None = None):
        self.spark = spark
        self.options = options
        self.tables = tables
        manifest = feed_files(landing).select("file_name", "feed", "modified_at")
        if options.skip_ledgered:
            ledgered = tables["load_log"].select("file_name").distinct()
            self.ledgered = manifest.join(ledgered, "file_name", "left_semi").select("file_name")
        else:
            self.ledgered = None
        self.manifest = manifest
        self.order = self._order(manifest)
        settings = {"header_aliases": options.header_aliases, "keep_currency": options.keep_currency, "exclude": self.ledgered}
        drop = FolderDrop(landing, folder, **settings) if folder else ParsedDrop(landing, **settings)
        self.drop = drop
        self.structure = drop.structure
        self.tx_values = drop.tx_values
        self.cu_values = drop.cu_values

    # ordering ------------------------------------------------------------------------------
    def _order(self, manifest: DataFrame) -> DataFrame:
        if self.options.order == "arrival":
            key = F.struct(F.col("modified_at").alias("a"), F.lit(0).alias("b"), F.col("file_name"))
        else:
            rank = F.lit(len(self.options.feed_order))
            for i, feed in reversed(list(enumerate(self.options.feed_order))):
                rank = F.when(F.col("feed") == feed, F.lit(i)).otherwise(rank)
            key = F.struct(F.lit(None).cast("timestamp_ntz").alias("a"), rank.alias("b"), F.col("file_name"))
        return manifest.select("file_name", "feed", key.alias("order_key"))

    # validation ----------------------------------------------------------------------------
    def verdicts(self, contracts: dict[str, str] | None = None) -> DataFrame:
        structure = self.structure
        widths = None
        if self.options.header_aliases:
            mapped = C.map_header(F.col("columns"), self.options.header_aliases)
            layout = C.has_columns(mapped, FEEDS["transactions"]["columns"] + ["currency"])
            structure = structure.withColumn(
                "column_count",
                F.when((F.col("feed") == "transactions") & (F.col("column_count") == 8) & ~layout,
                       F.lit(-1)).otherwise(F.col("column_count")))
            widths = {"transactions": [8]}
        return validate_batches(structure, contracts, accepted_widths=widths)

    # cleaned rows --------------------------------------------------------------------------
    def tx_judged_rows(self) -> DataFrame:
        """Kept transaction records of files with the needed columns (overflow rows included)."""
        return self.tx_values.where(F.col("has_all_columns") & ~F.col("incomplete"))

    def tx_clean(self) -> DataFrame:
        return C.clean_transactions(self.tx_values)

    def cu_clean(self) -> DataFrame:
        return C.clean_customers(self.cu_values)

    def _bad_parse_files(self) -> DataFrame:
        tx = self.tx_values.where(F.col("unparseable")).select("file_name")
        cu = self.cu_values.where(F.col("unparseable")).select("file_name")
        return tx.unionByName(cu).distinct()

    # checks --------------------------------------------------------------------------------
    def type_violations(self) -> DataFrame:
        tx_limits = dict(K.TRANSACTION_LIMITS)
        if self.options.keep_currency:
            tx_limits["currency_text"] = TEXT_LIMITS["transactions"]["currency"]
        tx_rows = self.tx_judged_rows().join(self._bad_parse_files(), "file_name", "left_anti")
        cu_rows = self.cu_clean()
        tx = K.type_violations(tx_rows, "record_no", tx_limits, overflow_column="overflow")
        tx = tx.withColumn("column_name", F.when(F.col("column_name") == "currency_text", F.lit("currency"))
                           .otherwise(F.col("column_name")))
        return tx.unionByName(K.type_violations(cu_rows, "element_no", K.CUSTOMER_LIMITS, key="customer_id"))

    def key_problems(self) -> DataFrame:
        tx, cu = self.tx_clean(), self.cu_clean()
        out = []
        for feed, rows, key, stored in (("transactions", tx, "transaction_id", self.tables["transactions"]),
                                        ("customers", cu, "customer_id", self.tables["customers"])):
            out.append(K.repeated_keys(rows, key).select(
                "file_name", F.lit(feed).alias("feed"), "key_value", F.lit("repeated_in_file").alias("problem")))
            out.append(K.stored_keys(rows, key, stored).select(
                "file_name", F.lit(feed).alias("feed"), "key_value", F.lit("already_stored").alias("problem")))
        return out[0].unionByName(out[1]).unionByName(out[2]).unionByName(out[3])

    def reference_problems(self, run_customers: DataFrame | None = None) -> DataFrame:
        """Unknown merchants and customers. ``run_customers`` (customer_id, order_key) adds customers
        accepted earlier in this run as parents of the transaction files after them."""
        tx, cu = self.tx_clean(), self.cu_clean()
        merchants = self.tables["merchants"]
        a = K.missing_parents(tx, "record_no", "merchant_id", merchants, "merchant_id")
        b = K.missing_parents(tx, "record_no", "customer_id", self.tables["customers"], "customer_id")
        if run_customers is not None:
            found = (b.join(self.order.select("file_name", "order_key"), "file_name")
                     .join(run_customers.select(F.col("customer_id").alias("value"),
                                                F.col("order_key").alias("parent_order")), "value")
                     .where(F.col("parent_order") < F.col("order_key"))
                     .select("file_name", "row_no", "column_name", "value").distinct())
            b = b.join(found, ["file_name", "row_no", "column_name", "value"], "left_anti")
        c = K.missing_parents(cu, "element_no", "merchant_id", merchants, "merchant_id")
        return a.unionByName(b).unionByName(c)

    # per-file facts ------------------------------------------------------------------------
    def _file_facts(self, run_customers: DataFrame | None = None) -> DataFrame:
        """One row per feed file that was read, with a flag per reason.

        Each feed's typed rows are annotated once with three key lookups (stored key, merchant,
        customer), then aggregated per (file, key) and per file, so every flag of a file comes
        out of one pass instead of one aggregate-and-join per check.
        """
        s = self.structure.select("file_name", "feed", "readable")
        v = self.verdicts().select("file_name", F.col("reason").alias("skip_reason"))
        flags = self._transaction_flags(run_customers).unionByName(self._customer_flags())
        facts = s.join(v, "file_name", "left").join(flags, "file_name", "left")
        return facts.select(
            "file_name", "feed", "readable", "skip_reason",
            F.coalesce(F.col("missing_column"), F.lit(False)).alias("missing_column"),
            *[F.coalesce(F.col(c), F.lit(False)).alias(c)
              for c in ("unparseable_time", "bad_value", "repeated_key", "stored_key", "unknown_parent")])

    @staticmethod
    def _lookup(rows: DataFrame, column: str, table: DataFrame, key: str, flag: str) -> DataFrame:
        """Add ``flag``: the non-null ``column`` value exists as ``table.key``.

        Only the drop's own keys are looked up in the (possibly huge) table; the hits, at most
        one per distinct drop key, are joined back to the rows.
        """
        hits = K.present_keys(rows.select(F.col(column).alias("_k")), table, key).select(
            F.col("_k").alias(f"_{flag}"))
        return (rows.join(hits, rows[column] == hits[f"_{flag}"], "left")
                .withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}"))

    @classmethod
    def _known(cls, rows: DataFrame, column: str, parents: DataFrame, parent_key: str, flag: str) -> DataFrame:
        """Add ``flag``: the non-null ``column`` value has a parent row (null references pass)."""
        return (cls._lookup(rows, column, parents, parent_key, flag)
                .withColumn(flag, F.col(column).isNull() | F.col(flag)))

    def _per_file(self, rows: DataFrame, key: str, kept, row_bad) -> DataFrame:
        per_key = rows.groupBy("file_name", key).agg(
            F.count_if(kept).alias("_n"),
            F.max(F.col("unparseable").cast("int")).alias("_unparse"),
            F.min(F.col("has_all_columns").cast("int")).alias("_cols"),
            F.max((kept & row_bad).cast("int")).alias("_bad"),
            F.max((kept & F.col("_stored")).cast("int")).alias("_stored"),
            F.max((kept & ~(F.col("_merchant_known") & F.col("_customer_known"))).cast("int")).alias("_unknown"))
        return per_key.groupBy("file_name").agg(
            (F.min("_cols") == 0).alias("missing_column"),
            (F.max("_unparse") == 1).alias("unparseable_time"),
            (F.max("_bad") == 1).alias("bad_value"),
            F.max(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_key"),
            (F.max("_stored") == 1).alias("stored_key"),
            (F.max("_unknown") == 1).alias("unknown_parent"))

    def _transaction_flags(self, run_customers: DataFrame | None) -> DataFrame:
        rows = self.tx_values.select("file_name", "transaction_id", "merchant_id", "customer_id", "status",
                                     "payment_method", "has_all_columns", "incomplete", "unparseable", "overflow",
                                     *(["currency_text"] if self.options.keep_currency else []))
        limits = dict(K.TRANSACTION_LIMITS)
        if self.options.keep_currency:
            limits["currency_text"] = TEXT_LIMITS["transactions"]["currency"]
        too_long = F.lit(False)
        for c, n in limits.items():
            too_long = too_long | text_too_long(F.col(c), n)
        rows = self._lookup(rows, "transaction_id", self.tables["transactions"], "transaction_id", "_stored")
        rows = self._known(rows, "merchant_id", self.tables["merchants"], "merchant_id", "_merchant_known")
        rows = self._known(rows, "customer_id", self.tables["customers"], "customer_id", "_customer_known")
        if run_customers is not None:
            earliest = (run_customers.groupBy("customer_id").agg(F.min("order_key").alias("_parent_order"))
                        .withColumnRenamed("customer_id", "_run_customer"))
            order = self.order.select(F.col("file_name").alias("_f"), F.col("order_key").alias("_own_order"))
            rows = (rows.join(order, rows["file_name"] == order["_f"], "left").drop("_f")
                    .join(earliest, rows["customer_id"] == earliest["_run_customer"], "left")
                    .withColumn("_customer_known", F.col("_customer_known")
                                | F.coalesce(F.col("_parent_order") < F.col("_own_order"), F.lit(False)))
                    .drop("_run_customer", "_parent_order", "_own_order"))
        kept = F.col("has_all_columns") & ~F.col("incomplete")
        return self._per_file(rows, "transaction_id", kept, F.col("overflow") | too_long)

    def _customer_flags(self) -> DataFrame:
        rows = self.cu_values
        too_long = F.lit(False)
        for c, n in K.CUSTOMER_LIMITS.items():
            too_long = too_long | text_too_long(F.col(c), n)
        rows = self._lookup(rows, "customer_id", self.tables["customers"], "customer_id", "_stored")
        rows = self._known(rows, "merchant_id", self.tables["merchants"], "merchant_id", "_merchant_known")
        rows = rows.withColumn("_customer_known", F.lit(True))
        # A null customer id breaks the table's key even where the file's first column is another.
        return self._per_file(rows, "customer_id", F.col("has_created_at"),
                              too_long | F.col("customer_id").isNull())

    def clean_keys(self) -> DataFrame:
        """Distinct (file_name, feed, key) over the clean rows of every file."""
        tx = self.tx_clean().select("file_name", F.lit("transactions").alias("feed"),
                                    F.col("transaction_id").alias("key"))
        cu = self.cu_clean().select("file_name", F.lit("customers").alias("feed"),
                                    F.col("customer_id").alias("key"))
        return tx.unionByName(cu).where(F.col("key").isNotNull()).distinct()

    def clean_row_counts(self) -> DataFrame:
        tx = self.tx_clean().groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_clean"))
        cu = self.cu_clean().groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_clean"))
        return tx.unionByName(cu)

    def decide(self) -> DataFrame:
        """Judge every manifest file. Returns file_name, feed, outcome, reason, rows_loaded,
        accepted, blocked_by and candidate (one row per file).

        Files are settled in as few passes as the rules allow: one pass for both feeds, unless
        customer files can come before transaction files, whose customer references may then
        point at customers accepted earlier in the same run.
        """
        checkpoint_root(self.spark)
        keys = materialize(self.clean_keys())
        if self._customers_precede():
            first = self._settle(keys, ["customers"], None)
            run_customers = (self.cu_clean().join(first.where(F.col("accepted")).select("file_name"), "file_name")
                             .join(self.order.select("file_name", "order_key"), "file_name")
                             .select("customer_id", "order_key"))
            decided = first.unionByName(self._settle(keys, ["transactions"], run_customers))
        else:
            decided = self._settle(keys, ["transactions", "customers"], None)
        counts = self.clean_row_counts()
        out = (self.manifest.select("file_name", "feed")
               .join(decided.drop("feed"), "file_name", "left")
               .join(counts, "file_name", "left"))
        if self.ledgered is not None:
            out = out.join(self.ledgered.withColumn("_ledgered", F.lit(True)), "file_name", "left")
        else:
            out = out.withColumn("_ledgered", F.lit(None).cast("boolean"))
        outcome = (F.when(F.col("_ledgered"), F.lit("already_loaded"))
                   .when(F.col("accepted") & F.col("reason").isNull(), F.lit("loaded"))
                   .when(F.col("reason").isin(SKIP_REASONS), F.lit("skipped"))
                   .otherwise(F.lit("failed")))
        return (out.select(
            "file_name", "feed", outcome.alias("outcome"),
            F.when(F.col("_ledgered"), F.lit(None).cast("string")).otherwise(F.col("reason")).alias("reason"),
            F.when(outcome == "loaded", F.coalesce(F.col("rows_clean"), F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
            F.when(F.col("candidate"), F.col("blocked_by")).alias("blocked_by"),
            F.coalesce(F.col("candidate"), F.lit(False)).alias("candidate")))

    def _settle(self, keys: DataFrame, feeds: list[str], run_customers: DataFrame | None) -> DataFrame:
        """Reasons, acceptance and blockers for the files of ``feeds``."""
        facts = self._file_facts(run_customers).where(F.col("feed").isin(feeds))
        first_reason = F.when(~F.col("readable"), F.lit("unreadable")).when(
            F.col("skip_reason").isNotNull(), F.col("skip_reason"))
        for flag in REASON_ORDER[4:9]:
            first_reason = first_reason.when(F.col(flag), F.lit(flag))
        judged = materialize(facts.select("file_name", "feed", first_reason.alias("pre_reason"),
                                          F.col("unknown_parent")))
        order = self.order.select("file_name", "order_key")
        feed_keys = keys.where(F.col("feed").isin(feeds))
        candidates = (judged.where(F.col("pre_reason").isNull() & ~F.col("unknown_parent"))
                      .join(order, "file_name"))
        settled = K.settle_key_clashes(self.spark, feed_keys, candidates)
        accepted = settled.where(F.col("accepted")).select("file_name")
        clash = K.clashes_with_accepted(feed_keys, order, accepted)
        return (
            judged.join(settled, "file_name", "left").join(clash, "file_name", "left")
            .select("file_name", "feed",
                    F.coalesce(F.col("pre_reason"),
                               F.when(F.col("clashes_with").isNotNull(), F.lit("clashing_file")),
                               F.when(F.col("unknown_parent"), F.lit("unknown_parent"))).alias("reason"),
                    F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
                    F.coalesce(F.col("blocked_by"), F.col("clashes_with")).alias("blocked_by"),
                    (F.col("pre_reason").isNull() & ~F.col("unknown_parent")).alias("candidate")))

    def _customers_precede(self) -> bool:
        """Whether a customer file can come before a transaction file in processing order."""
        if self.options.order == "arrival":
            return True
        order = self.options.feed_order
        return order.index("customers") < order.index("transactions")

    # rows to write -------------------------------------------------------------------------
    def transaction_rows(self, loaded: DataFrame, load_time: dt.datetime) -> DataFrame:
        """Table rows of loaded transaction files: defaults filled, one load time for the run."""
        rows = self.tx_clean().join(loaded.select("file_name"), "file_name", "left_semi")
        if self.options.keep_currency:
            cur = self.tx_values.select("file_name", "record_no", "column_count", "currency_text")
            rows = rows.join(cur, ["file_name", "record_no"], "left")
            currency = F.when(F.col("column_count") == 8, F.col("currency_text")).otherwise(F.lit(DEFAULT_CURRENCY))
        else:
            currency = F.lit(DEFAULT_CURRENCY)
        return apply_defaults(rows, load_time, currency)

    def customer_rows(self, loaded: DataFrame) -> DataFrame:
        rows = self.cu_clean().join(loaded.select("file_name"), "file_name", "left_semi")
        return rows.select("file_name", "element_no", *FEEDS["customers"]["columns"])


def apply_defaults(clean_rows: DataFrame, load_time: dt.datetime, currency=None) -> DataFrame:
    """Shape cleaned transaction records for the table: the seven load columns by name, the
    currency default (the load omits the column) and one load time for the whole run."""
    currency = currency if currency is not None else F.lit(DEFAULT_CURRENCY)
    return clean_rows.select(
        "file_name", "record_no", "transaction_id", "merchant_id", "customer_id", "amount",
        currency.cast("string").alias("currency"), "transaction_date", "status", "payment_method",
        F.lit(load_time).cast("timestamp_ntz").alias("created_at"))


@dataclass
class RunResult:
    run_id: str
    outcomes: DataFrame
    transactions_appended: DataFrame
    customers_appended: DataFrame
    ledger_appended: DataFrame

    def totals(self) -> DataFrame:
        return outcome_totals(self.outcomes)


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Files loaded, skipped and failed, rows loaded, errors (failed files) and success."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count_if(o == "loaded").alias("files_loaded"),
        F.count_if(o == "skipped").alias("files_skipped"),
        F.count_if(o == "failed").alias("files_failed"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).select("files_loaded", "files_skipped", "files_failed", "rows_loaded",
             F.col("files_failed").alias("errors"), (F.col("files_failed") == 0).alias("succeeded"))


def run_ingest(spark: SparkSession, landing: DataFrame, warehouse: Warehouse,
               options: IngestOptions = STANDARD, run_id: str | None = None,
               stop_after: str | None = None, publish: bool = True, folder: str | None = None) -> RunResult:
    """Run (or resume) one ingestion run of a landing drop into the warehouse.

    Steps, each durable and skipped when already done for ``run_id``: 1. judge every file and
    record the outcomes and the run's load time; 2. append the loaded files' rows to
    transactions and customers (each table's append commits whole); 3. append one load log
    line per loaded file. ``stop_after`` ('judge' or 'append') ends the run early, as a stop
    would; calling again with the same ``run_id`` finishes it. Once the run is committed, the tables
    and reports are registered again as SQL views, so the names show the new rows, unless
    ``publish`` is off. Name the landing folder in ``folder`` if transaction files may be too large for a row.
    """
    run_id = run_id or uuid.uuid4().hex[:16]
    record = warehouse.recorded_outcomes(run_id)
    judgement = None
    load_time = None
    if record:
        recorded = spark.read.parquet(record[0])
    else:
        tables = {n: warehouse.table(n) for n in ("merchants", "customers", "transactions", "load_log")}
        judgement = Judgement(spark, landing, tables, options, folder)
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        decided = judgement.decide()
        # Every attempt has its own folder, so one that was stopped half way is not in the way of the next.
        attempt = f"{warehouse.run_path(run_id)}/outcomes/attempt-{uuid.uuid4().hex[:8]}"
        decided.withColumn("load_time", F.lit(load_time).cast("timestamp_ntz")).write.mode("errorifexists").parquet(attempt)
        recorded = spark.read.parquet(attempt)
    outcomes = recorded.select(*OUTCOME_COLUMNS, "reason", "accepted", "blocked_by", "candidate")
    if stop_after == "judge":
        return RunResult(run_id, outcomes, _empty(spark, "transactions"), _empty(spark, "customers"),
                         _empty(spark, "load_log"))
    if load_time is None:
        first = recorded.select("load_time").limit(1).collect()
        load_time = first[0][0] if first else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    loaded = recorded.where(F.col("outcome") == "loaded").select("file_name", "feed")
    tx_done = warehouse.committed_load("transactions", run_id)
    cu_done = warehouse.committed_load("customers", run_id)
    if (not tx_done or not cu_done) and judgement is None:
        # The rows to append depend only on the landing files, not on the stored tables.
        tables = {n: warehouse.table(n) for n in ("merchants", "customers", "transactions", "load_log")}
        judgement = Judgement(spark, landing, tables, options, folder)
    if not tx_done:
        rows = judgement.transaction_rows(loaded.where(F.col("feed") == "transactions"), load_time)
        tx_done = warehouse.append("transactions", rows.drop("file_name", "record_no"), run_id)
    if not cu_done:
        rows = judgement.customer_rows(loaded.where(F.col("feed") == "customers"))
        cu_done = warehouse.append("customers", rows.drop("file_name", "element_no"), run_id)
    tx_appended = spark.read.parquet(tx_done)
    cu_appended = spark.read.parquet(cu_done)
    if stop_after == "append":
        return RunResult(run_id, outcomes, tx_appended, cu_appended, _empty(spark, "load_log"))
    ledger_done = warehouse.committed_load("load_log", run_id)
    if not ledger_done:
        commit_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        lines = loaded.select(F.lit(commit_time).cast("timestamp_ntz").alias("processed_at"), "file_name")
        ledger_done = warehouse.append("load_log", lines, run_id)
    if publish:
        publish_names(spark, warehouse.tables())
    return RunResult(run_id, outcomes, tx_appended, cu_appended, spark.read.parquet(ledger_done))


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_SCHEMAS[name])


def row_accounting(outcomes: DataFrame, judgement: Judgement) -> DataFrame:
    """Per transaction file: rows read, loaded, dropped as incomplete, and rejected with the file."""
    read = judgement.structure.where(F.col("feed") == "transactions").select(
        "file_name", F.coalesce(F.col("row_count"), F.lit(0)).alias("rows_read"))
    dropped = C.drop_incomplete_counts(judgement.tx_values).select("file_name", "rows_dropped")
    tx = outcomes.where(F.col("feed") == "transactions").select("file_name", "outcome", "rows_loaded")
    j = tx.join(read, "file_name", "left").join(dropped, "file_name", "left")
    loaded = F.col("outcome") == "loaded"
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    return j.select(
        "file_name", "outcome", rows_read.alias("rows_read"),
        F.when(loaded, F.col("rows_loaded")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(loaded, F.coalesce(F.col("rows_dropped"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_dropped"),
        F.when(loaded, F.lit(0)).otherwise(rows_read).cast("bigint").alias("rows_rejected"))

"""Ready-to-run jobs: each takes a session and a folder of ``<table>.parquet`` tables.

These are the entry points a scheduler calls. Each reads the stored tables it needs from the
folder (column pruning and filters reach the Parquet scan) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_bucket, file_date, iso_date_from_compact, parse_timestamp_text, week_bucket
from tillroll.functions.money import coerce_amount_text
from tillroll.functions.text import lower_strip, strip_ws, upper_strip
from tillroll.operators import cleaning as C
from tillroll.operators import metrics as M
from tillroll.operators import validation as V
from tillroll.plans import analysis as A
from tillroll.plans import compaction as L
from tillroll.plans import ingest as I
from tillroll.plans import landing_upkeep as U
from tillroll.plans import reports as R
from tillroll.plans import sharing as S
from tillroll.plans import warehouse as W
from tillroll.session import apply_query_settings, materialize, new_work_folder
from tillroll.sources.csv_feed import column_of
from tillroll.sources.feeds import ParsedDrop
from tillroll.sources.json_feed import value_of
from tillroll.sources.landing import landing_manifest
from tillroll.sources.tables import ALL_SCHEMAS, Warehouse, read_table
from tillroll.streaming import ingest as SI
from tillroll.streaming import reports as SR


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    apply_query_settings(spark)
    return [read_table(spark, folder, n) for n in names]


# Reports ----------------------------------------------------------------------------------------

def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report: per day and status (completed, pending, refunded) count, total, exact mean,
    distinct merchants and customers; also published as a view."""
    (t,) = _tables(spark, folder, "transactions")
    out = R.daily_summary(t)
    out.createOrReplaceTempView("daily_summary")
    return out


def weekly_merchant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly report per merchant of completed and refunded sales, counting a sale once per
    refund; also published as a view."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    out = R.weekly_merchant_report(t, m, r)
    out.createOrReplaceTempView("weekly_merchant_report")
    return out


def merchant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant scorecard: one row per trading merchant with counts, revenue, refunds, rates, span,
    latest day trend and ranks; also published as a view."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    out = R.merchant_performance(t, m, r)
    out.createOrReplaceTempView("merchant_performance")
    return out


def weekly_merchant_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly report per merchant in which each sale counts once, whatever its number of refunds."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    return R.weekly_merchant_report_corrected(t, m, r)


def daily_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report split by stored currency; nothing is summed across currencies."""
    (t,) = _tables(spark, folder, "transactions")
    return R.daily_summary_by_currency(t)


def latest_weekly_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 weekly report rows by newest week, then merchant name, with their positions."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    return R.latest_weekly_top20(t, m, r)


def report_ordering(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row's 1-based position in its report's documented order."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    return R.report_ordering(t, m, r)


def transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Health check: the number of stored transactions."""
    (t,) = _tables(spark, folder, "transactions")
    return R.transaction_count(t)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four tables and three reports as SQL views and return each name's row count."""
    names = ("merchants", "customers", "transactions", "refunds")
    tables = dict(zip(names, _tables(spark, folder, *names)))
    return R.publish_reports(spark, tables)


# Report parts -----------------------------------------------------------------------------------

def filter_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """The daily, weekly and trend status populations: one row per population and member transaction."""
    (t,) = _tables(spark, folder, "transactions")
    return M.status_populations(t)


def join_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their merchant's name and category; unknown merchants drop out."""
    t, m = _tables(spark, folder, "transactions", "merchants")
    return M.join_merchants(t.select("transaction_id", "merchant_id"), m).select(
        "transaction_id", "merchant_id", "merchant_name", "category")


def join_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction paired with each of its refunds, or once with none."""
    t, r = _tables(spark, folder, "transactions", "refunds")
    return M.join_refunds(t.select("transaction_id", "amount"), r).select(
        "transaction_id", "refund_id", "transaction_amount", "refund_amount")


def daily_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, amount total and exact mean per day and status over all transactions."""
    (t,) = _tables(spark, folder, "transactions")
    return M.daily_status_totals(t)


def distinct_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct merchants and customers per day."""
    (t,) = _tables(spark, folder, "transactions")
    return M.distinct_parties(t)


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, gross and refunds per week and merchant_id over sales paired with their refunds."""
    t, r = _tables(spark, folder, "transactions", "refunds")
    return M.weekly_paired_totals(t, r, with_customers=False)


def merchant_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant_id: counts by status, completed amount and distinct customers."""
    (t,) = _tables(spark, folder, "transactions")
    return M.merchant_status_totals(t)


def merchant_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last transaction time per merchant_id."""
    (t,) = _tables(spark, folder, "transactions")
    return M.merchant_activity_span(t)


def merchant_refund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct refunds and refund sum per merchant over its completed and refunded sales."""
    t, r = _tables(spark, folder, "transactions", "refunds")
    return M.merchant_refund_totals(t, r)


def merchant_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per merchant and day."""
    (t,) = _tables(spark, folder, "transactions")
    return M.merchant_daily_revenue(t)


def rolling_revenue_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant trading day, the exact mean of that day and up to six earlier trading days."""
    (t,) = _tables(spark, folder, "transactions")
    return M.rolling_revenue_average(M.merchant_daily_revenue(t))


def latest_trading_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's newest trading day with its revenue and rolling mean."""
    (t,) = _tables(spark, folder, "transactions")
    return M.latest_trading_day(M.rolling_revenue_average(M.merchant_daily_revenue(t)))


def day_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of each transaction."""
    (t,) = _tables(spark, folder, "transactions")
    return t.select("transaction_id", day_bucket(F.col("transaction_date")).alias("transaction_day"))


def week_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monday of each transaction's week."""
    (t,) = _tables(spark, folder, "transactions")
    return t.select("transaction_id", week_bucket(F.col("transaction_date")).alias("week"))


def _scorecard_merchants(spark: SparkSession, folder: str, with_refunds: bool = False) -> DataFrame:
    """Merchants with transactions, with their stats and (optionally) refund totals."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    card = M.join_merchant_stats(m.select("merchant_id", "merchant_name"), M.merchant_stats(t))
    if with_refunds:
        card = card.join(M.merchant_refund_totals(t, r).select("merchant_id", "refund_amount"),
                         "merchant_id", "left")
    return card


def join_merchant_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that have transactions, with their transaction count."""
    return _scorecard_merchants(spark, folder).select("merchant_id", "merchant_name", "total_transactions")


def join_optional_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per scorecard merchant, its refund total and latest trading day, null when absent."""
    t, m, r = _tables(spark, folder, "transactions", "merchants", "refunds")
    card = M.join_merchant_stats(m.select("merchant_id"), M.merchant_stats(t).select("merchant_id"))
    refunds = M.merchant_refund_totals(t, r).select(
        "merchant_id", "refund_amount", F.lit(True).alias("has_refund_stats"))
    latest = M.latest_trading_day(M.rolling_revenue_average(M.merchant_daily_revenue(t))).select(
        "merchant_id", F.col("txn_date").alias("latest_day"),
        F.col("daily_amount").alias("latest_daily_amount"), F.lit(True).alias("has_latest_day"))
    out = card.join(refunds, "merchant_id", "left").join(latest, "merchant_id", "left")
    return out.select("merchant_id", F.coalesce("has_refund_stats", F.lit(False)).alias("has_refund_stats"),
                      "refund_amount", F.coalesce("has_latest_day", F.lit(False)).alias("has_latest_day"),
                      "latest_day", "latest_daily_amount")


def revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Global rank of scorecard merchants by completed revenue (ties share a rank)."""
    card = _scorecard_merchants(spark, folder)
    return M.rank_desc(card, "gross_completed_amount", "revenue_rank").select(
        "merchant_id", "gross_completed_amount", "revenue_rank")


def customer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Global rank of scorecard merchants by distinct customers (ties share a rank)."""
    card = _scorecard_merchants(spark, folder)
    return M.rank_desc(card, "unique_customers", "customer_rank").select(
        "merchant_id", "unique_customers", "customer_rank")


def net_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue minus refunds per scorecard merchant, null-keeping and zero-filling."""
    card = _scorecard_merchants(spark, folder, with_refunds=True)
    net, zero_filled = M.net_amounts("gross_completed_amount", "refund_amount")
    return card.select("merchant_id", "gross_completed_amount", "refund_amount",
                       net.alias("net_amount"), zero_filled.alias("net_amount_zero_filled"))


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Completed share of each scorecard merchant's transactions, in percent."""
    card = _scorecard_merchants(spark, folder)
    return card.select("merchant_id", "completed_count", "total_transactions",
                       M.success_rate("completed_count", "total_transactions").alias("success_rate_pct"))


def refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded amount as a percentage of completed revenue per scorecard merchant."""
    card = _scorecard_merchants(spark, folder, with_refunds=True)
    return card.select("merchant_id", "refund_amount", "gross_completed_amount",
                       M.refund_rate("refund_amount", "gross_completed_amount").alias("refund_rate_pct"))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Average completed sale per scorecard merchant."""
    card = _scorecard_merchants(spark, folder)
    return card.select("merchant_id", "gross_completed_amount", "completed_count",
                       M.average_ticket("gross_completed_amount", "completed_count").alias("avg_transaction_value"))


# Landing files ----------------------------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    apply_query_settings(spark)
    return read_table(spark, folder, "landing_files")


def _drop(spark: SparkSession, folder: str) -> ParsedDrop:
    return ParsedDrop(_landing(spark, folder))


def landing_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files of the landing drop by feed and name, with size, arrival time and position."""
    return landing_manifest(_landing(spark, folder))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction file's records as text under its own header."""
    return _drop(spark, folder).csv_records


def scan_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer file's array elements as text aligned with the file's keys."""
    return _drop(spark, folder).json_rows


def _structure(spark: SparkSession, folder: str) -> DataFrame:
    return _drop(spark, folder).structure


def check_column_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable feed file, its column count and whether it is seven."""
    return V.check_column_count(_structure(spark, folder))


def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable feed file, its row count and whether it has rows."""
    return V.check_non_empty(_structure(spark, folder))


def check_null_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable feed file, the nulls in its first column and whether there are none."""
    return V.check_null_key(_structure(spark, folder))


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable feed file, the structural verdict and the first failing check."""
    return V.validate_batches(_structure(spark, folder),
                              {"transactions": "transactions", "customers": "customers"})


def tag_file_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file's eight-digit name date, or null."""
    return _landing(spark, folder).select("file_name", file_date(F.col("file_name")).alias("file_date"))


def reformat_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each name date as ISO text, with whether it is a real calendar date."""
    tagged = tag_file_date(spark, folder).where(F.col("file_date").isNotNull())
    iso = iso_date_from_compact(F.col("file_date"))
    return tagged.select("file_name", "file_date", iso.alias("iso_date"), iso.isNotNull().alias("valid"))


def sanitize_text(spark: SparkSession, folder: str, max_length: int = 30) -> DataFrame:
    """Merchant names and categories stripped and cut to a maximum length."""
    (m,) = _tables(spark, folder, "merchants")
    return C.sanitize_text(m.select("merchant_id", "merchant_name", "category"),
                           ["merchant_name", "category"], max_length)


# Cleaning ---------------------------------------------------------------------------------------

def _csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _drop(spark, folder).csv_records


def _json_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _drop(spark, folder).json_rows


def _any_per_file(rows: DataFrame, flag: str, name: str) -> DataFrame:
    """Add ``name``: true on every row of a file where any row has ``flag`` (pre-aggregated by file)."""
    per_file = rows.groupBy("file_name").agg(F.max(F.col(flag).cast("int")).alias("_any"))
    return rows.join(per_file, "file_name").withColumn(name, F.col("_any") == 1).drop("_any")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned transaction records of files that parse, incomplete records dropped."""
    return C.clean_transactions(_drop(spark, folder).tx_values)


def parse_transaction_time(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed transaction times, with unparseable values and the files they fail."""
    rows = _csv_rows(spark, folder).where(F.array_contains("header", "transaction_date"))
    ts, bad = parse_timestamp_text(column_of(F.col("header"), F.col("fields"), "transaction_date"))
    parsed = rows.select("file_name", "record_no", ts.alias("transaction_date"), bad.alias("unparseable"))
    return _any_per_file(parsed, "unparseable", "file_fails")


def coerce_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts as money, with overflowing values flagged."""
    rows = _csv_rows(spark, folder).where(F.array_contains("header", "amount"))
    amount, overflow = coerce_amount_text(column_of(F.col("header"), F.col("fields"), "amount"))
    return rows.select("file_name", "record_no", amount.alias("amount"), overflow.alias("overflow"))


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased, stripped status and payment method codes."""
    rows = _csv_rows(spark, folder).where(
        F.array_contains("header", "status") & F.array_contains("header", "payment_method"))
    return rows.select("file_name", "record_no",
                       lower_strip(column_of(F.col("header"), F.col("fields"), "status")).alias("status"),
                       lower_strip(column_of(F.col("header"), F.col("fields"), "payment_method"))
                       .alias("payment_method"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction file, records read, kept and dropped as incomplete."""
    drop = _drop(spark, folder)
    needed = C.has_columns(F.col("header"), ["transaction_id", "merchant_id", "amount"])
    files = drop.csv_files.where(F.col("readable") & needed).select("file_name")
    counts = C.drop_incomplete_counts(drop.tx_values)
    return (files.join(counts, "file_name", "left")
            .select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("rows_in", "rows_kept", "rows_dropped")]))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customer rows of files that parse; no row is dropped."""
    return C.clean_customers(_drop(spark, folder).cu_values)


def parse_customer_date(spark: SparkSession, folder: str) -> DataFrame:
    """Customer creation dates, with unparseable values and the files they fail."""
    rows = _json_rows(spark, folder).where(F.array_contains("keys", "created_at"))
    ts, bad = parse_timestamp_text(value_of(F.col("keys"), F.col("values"), "created_at"))
    parsed = rows.select("file_name", "element_no", F.to_date(ts).alias("created_at"), bad.alias("unparseable"))
    return _any_per_file(parsed, "unparseable", "file_fails")


def strip_contact_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Customer email and names stripped of surrounding white space."""
    rows = _json_rows(spark, folder)
    return rows.select("file_name", "element_no",
                       *[strip_ws(value_of(F.col("keys"), F.col("values"), c)).alias(c)
                         for c in ("email", "first_name", "last_name")])


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer countries upper-cased and stripped."""
    rows = _json_rows(spark, folder)
    return rows.select("file_name", "element_no",
                       upper_strip(value_of(F.col("keys"), F.col("values"), "country")).alias("country"))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned transaction rows shaped for the table: currency default and one load time."""
    load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return I.apply_defaults(clean_transactions(spark, folder), load_time)


# Checks and ingestion ---------------------------------------------------------------------------

def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse whose base tables are the given folder's tables (read, never written)."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"), base=folder)


def _judgement(spark: SparkSession, folder: str, options: I.IngestOptions = I.STANDARD) -> I.Judgement:
    wh = _warehouse(spark, folder)
    tables = {n: wh.table(n) for n in ("merchants", "customers", "transactions", "load_log")}
    return I.Judgement(spark, _landing(spark, folder), tables, options)


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values the stored types would reject: text too long, amounts too large."""
    return _judgement(spark, folder).type_violations()


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Feed keys repeated within a file or already stored."""
    return _judgement(spark, folder).key_problems()


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed references without a parent merchant or customer."""
    return _judgement(spark, folder).reference_problems()


def settle_file_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For otherwise good files, whether each may load given key clashes with earlier files."""
    decided = _judgement(spark, folder).decide()
    return decided.where(F.col("candidate")).select(
        "file_name", "accepted", F.when(~F.col("accepted"), F.col("blocked_by")).alias("blocked_by"))


def _run(spark: SparkSession, folder: str, options: I.IngestOptions = I.STANDARD):
    wh = _warehouse(spark, folder)
    # The warehouse is this job's own, so its names are not published.
    result = I.run_ingest(spark, _landing(spark, folder), wh, options, publish=False)
    return wh, result


def ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion of the landing drop into a fresh warehouse over the given tables; one outcome per file."""
    return _run(spark, folder)[1].outcomes.select(*I.OUTCOME_COLUMNS)


def ingest_outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of one ingestion run: files by outcome, rows loaded, errors, success."""
    return _run(spark, folder)[1].totals()


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files an ingestion run did not load, with their outcome and first reason."""
    outcomes = _run(spark, folder)[1].outcomes
    return outcomes.where(F.col("outcome").isin("skipped", "failed")).select("file_name", "feed", "outcome", "reason")


def admit_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per validated feed file, its clean rows and whether they are admitted whole."""
    judgement = _judgement(spark, folder)
    decided = judgement.decide()
    passed = judgement.verdicts().where(F.col("passed")).select("file_name")
    counts = judgement.clean_row_counts()
    rows_clean = F.coalesce(F.col("rows_clean"), F.lit(0)).cast("bigint")
    admitted = F.col("outcome") == "loaded"
    return (passed.join(decided, "file_name").join(counts, "file_name", "left")
            .select("file_name", rows_clean.alias("rows_clean"), admitted.alias("admitted"),
                    F.when(admitted, rows_clean).otherwise(F.lit(0)).cast("bigint").alias("rows_admitted")))


def ingest_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction file, records read, loaded, dropped and rejected."""
    judgement = _judgement(spark, folder)
    return I.row_accounting(judgement.decide(), judgement)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction rows one ingestion run appends."""
    return _run(spark, folder)[1].transactions_appended


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer rows one ingestion run appends."""
    return _run(spark, folder)[1].customers_appended


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The load log lines one ingestion run appends."""
    return _run(spark, folder)[1].ledger_appended.select("file_name", "processed_at")


def rerun_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of a second ingestion of the same drop after a first one."""
    wh = _warehouse(spark, folder)
    landing = _landing(spark, folder)
    I.run_ingest(spark, landing, wh)
    return I.run_ingest(spark, landing, wh).outcomes.select(*I.OUTCOME_COLUMNS)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after judging, start it again, stop after the appends, and finish it."""
    wh = _warehouse(spark, folder)
    landing = _landing(spark, folder)
    first = I.run_ingest(spark, landing, wh, stop_after="judge")
    I.run_ingest(spark, landing, wh, run_id=first.run_id, stop_after="append")
    return I.run_ingest(spark, landing, wh, run_id=first.run_id).outcomes.select(*I.OUTCOME_COLUMNS)


def resume_ingest_skip_ledgered(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of an ingestion that skips logged files and loads customers first."""
    return _run(spark, folder, I.RESUMING)[1].outcomes.select(*I.OUTCOME_COLUMNS)


def ingest_with_header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of an ingestion that also reads the drifted transaction layout."""
    return _run(spark, folder, I.WITH_ALIASES)[1].outcomes.select(*I.OUTCOME_COLUMNS)


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales, refunds and net per merchant and stored currency, after a load that keeps drifted files' currencies."""
    wh, _ = _run(spark, folder, I.WITH_ALIASES)
    return M.currency_exposure(wh.table("transactions"), wh.table("merchants"), wh.table("refunds"))


def ingest_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant scorecard after ingesting the landing drop."""
    wh, _ = _run(spark, folder)
    return R.merchant_performance(wh.table("transactions"), wh.table("merchants"), wh.table("refunds"))


def seed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a fresh warehouse to the given tables and report each table's row count."""
    names = ("merchants", "customers", "transactions", "refunds")
    seed = dict(zip(names, _tables(spark, folder, *names)))
    wh = W.seed_tables(spark, new_work_folder(spark, "warehouse"), seed)
    return W.table_counts(wh)


# Streams ----------------------------------------------------------------------------------------

def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A file stream over a stored table's Parquet files (each file arrives once)."""
    apply_query_settings(spark)
    return spark.readStream.schema(ALL_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report maintained from a stream of transaction files."""
    root = new_work_folder(spark, "stream-daily")
    return SR.stream_daily_summary(spark, _stream_of(spark, folder, "transactions"), root)


def stream_weekly_merchant_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly report maintained from streams of transactions and refunds."""
    root = new_work_folder(spark, "stream-weekly")
    (merchants,) = _tables(spark, folder, "merchants")
    return SR.stream_weekly_merchant_report(spark, _stream_of(spark, folder, "transactions"),
                                            _stream_of(spark, folder, "refunds"), merchants, root)


def stream_merchant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard maintained from streams of transactions and refunds."""
    root = new_work_folder(spark, "stream-scorecard")
    (merchants,) = _tables(spark, folder, "merchants")
    return SR.stream_merchant_performance(spark, _stream_of(spark, folder, "transactions"),
                                          _stream_of(spark, folder, "refunds"), merchants, root)


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion of landing files as they arrive, judged in arrival order."""
    wh = _warehouse(spark, folder)
    return SI.stream_ingest(spark, _stream_of(spark, folder, "landing_files"), wh, wh.root + "/stream-checkpoint")


# Further merchant reports -----------------------------------------------------------------------

def merchant_refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds per merchant and reason: count, amount and refunded sales."""
    t, r = _tables(spark, folder, "transactions", "refunds")
    return M.refund_reasons(t, r)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and merchant, transactions stored more than a day after they happened."""
    (t,) = _tables(spark, folder, "transactions")
    return M.late_arrivals(t)


def sales_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Payment success, revenue and customers by country, category and payment method, with every subtotal."""
    return A.sales_breakdown(*_tables(spark, folder, "transactions", "merchants"))


def merchant_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balances of every merchant and currency, carried forward."""
    return A.merchant_statements(*_tables(spark, folder, "transactions", "merchants", "refunds"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant and week of first purchase, how many customers came back in each later week."""
    return A.customer_retention(*_tables(spark, folder, "transactions"))


def recovered_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, failed payments and those the customer completed within a day."""
    return A.recovered_payments(*_tables(spark, folder, "transactions", "merchants"))


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, why the weekly report's net amount differs from the scorecard's."""
    return A.reconcile_reports(*_tables(spark, folder, "transactions", "merchants", "refunds"))


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly report rows that loading the landing drop adds or changes, with old and new figures."""
    before = R.weekly_merchant_report(*_tables(spark, folder, "transactions", "merchants", "refunds"))
    wh, _ = _run(spark, folder)
    return A.report_revisions(before, R.weekly_merchant_report(wh.table("transactions"), wh.table("merchants"), wh.table("refunds")))


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, whether landing folder, load log and stored tables agree."""
    return U.reconcile_loads(_landing(spark, folder), *_tables(spark, folder, "load_log", "transactions", "customers"))


# Warehouse upkeep -------------------------------------------------------------------------------

def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per stored day after a load whose tables were then stored anew, divided by day."""
    return L.day_totals(L.compact(_run(spark, folder)[0]))


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rows under every published name after seeding a warehouse, after a load into it, and after resetting it."""
    names = ("merchants", "customers", "transactions", "refunds")
    seed = dict(zip(names, _tables(spark, folder, *names)))
    root = new_work_folder(spark, "warehouse")

    def counted(wh: Warehouse, moment: str) -> DataFrame:
        # Stored at once, as the names stand for other tables after the next step.
        return materialize(R.publish_reports(spark, wh.tables()).select("name", F.col("row_count").alias(moment)))

    seeded = counted(W.seed_tables(spark, root, seed), "rows_seeded")
    wh = Warehouse(spark, root)
    I.run_ingest(spark, _landing(spark, folder), wh, publish=False)
    loaded = counted(wh, "rows_after_load")
    reset = counted(W.seed_tables(spark, root, seed), "rows_after_reset")
    return seeded.join(loaded, "name").join(reset, "name")


def share_warehouse_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions of a new copy of all tables, made for analysts: customers have stand-ins and no contact data.

    The session setting ``spark.tillroll.copy.secret`` keeps stand-ins alike from copy to copy; without it each copy has its own.
    """
    names = ("merchants", "customers", "transactions", "refunds")
    secret = spark.conf.get("spark.tillroll.copy.secret", None) or secrets.token_hex(32)
    return S.share_copy(spark, dict(zip(names, _tables(spark, folder, *names))), new_work_folder(spark, "shared-copy"), secret)["transactions"]

"""Command line: run an ingestion of a landing folder, or print a report.

    python -m tillroll ingest --landing <folder> --warehouse <append root> [--base <tables folder>]
                              [--run-id ID] [--resume] [--aliases]
    python -m tillroll report <name> --tables <folder> [--limit N]
    python -m tillroll reset --warehouse <append root> --seed <tables folder>
    python -m tillroll compact --warehouse <append root> [--base <tables folder>]

``ingest`` prints every file's outcome and the run totals; the process exits with status 1 when
any file failed (skipped files are not errors), so schedulers see a failed run. ``reset`` returns a warehouse to
its seed tables and an empty load log; ``compact`` stores its transactions and refunds anew, divided by day.
"""

from __future__ import annotations

import argparse
import sys

from tillroll import jobs
from tillroll.plans import ingest as I
from tillroll.plans.compaction import compact
from tillroll.plans.warehouse import seed_tables, table_counts
from tillroll.schemas import TABLES
from tillroll.session import build_session
from tillroll.sources.landing import read_landing_folder
from tillroll.sources.tables import Warehouse, read_table

REPORTS = {
    "daily_summary": jobs.daily_summary,
    "weekly_merchant_report": jobs.weekly_merchant_report,
    "merchant_performance": jobs.merchant_performance,
    "latest_weekly_top20": jobs.latest_weekly_top20,
    "weekly_merchant_report_corrected": jobs.weekly_merchant_report_corrected,
    "daily_summary_by_currency": jobs.daily_summary_by_currency,
    "merchant_refund_reasons": jobs.merchant_refund_reasons,
    "late_arrivals": jobs.late_arrivals,
    "transaction_count": jobs.transaction_count,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="load a landing folder into the warehouse")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--warehouse", required=True, help="folder for appended loads and run records")
    ing.add_argument("--base", help="folder of <table>.parquet base tables")
    ing.add_argument("--run-id")
    ing.add_argument("--resume", action="store_true", help="skip logged files, load customers first")
    ing.add_argument("--aliases", action="store_true", help="accept the drifted transaction layout")
    ing.add_argument("--show", type=int, default=50, help="file outcomes to print; the run's folder holds all of them")
    rep = sub.add_parser("report", help="print a report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--limit", type=int, default=50)
    res = sub.add_parser("reset", help="return the warehouse to its seed")
    res.add_argument("--warehouse", required=True)
    res.add_argument("--seed", required=True, help="folder of <table>.parquet seed tables")
    com = sub.add_parser("compact", help="store the warehouse's large tables by day")
    com.add_argument("--warehouse", required=True)
    com.add_argument("--base", help="folder of <table>.parquet base tables")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).show(args.limit, truncate=False)
        return 0
    if args.command == "reset":
        table_counts(seed_tables(spark, args.warehouse, {name: read_table(spark, args.seed, name) for name in TABLES})).show()
        return 0
    if args.command == "compact":
        table_counts(compact(Warehouse(spark, args.warehouse, base=args.base))).show()
        return 0
    options = I.RESUMING if args.resume else I.WITH_ALIASES if args.aliases else I.STANDARD
    warehouse = Warehouse(spark, args.warehouse, base=args.base)
    result = I.run_ingest(spark, read_landing_folder(spark, args.landing), warehouse, options, run_id=args.run_id,
                          folder=args.landing)
    result.outcomes.orderBy("feed", "file_name").show(args.show, truncate=False)
    print(f"all outcomes: {warehouse.recorded_outcomes(result.run_id)[0]}")
    totals = result.totals().first()
    print(f"run {result.run_id}: {totals['files_loaded']} loaded, {totals['files_skipped']} skipped, "
          f"{totals['files_failed']} failed, {totals['rows_loaded']} rows loaded, {totals['errors']} errors")
    return 0 if totals["succeeded"] else 1


if __name__ == "__main__":
    sys.exit(main())

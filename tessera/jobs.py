"""Command-line entry points for the jobs that write tables.

    spark-submit -m tessera.jobs visit-load      --input DIR|CSV --output DIR
    spark-submit -m tessera.jobs warehouse-load  --input DIR --output DIR
    spark-submit -m tessera.jobs sales-load      --input DIR --output DIR [--since TIME] [--before TIME]
    spark-submit -m tessera.jobs daily-revenue   --input DIR --output DIR [--watch]
    spark-submit -m tessera.jobs line-totals     --input DIR --changes DIR --output DIR [--watch]
    spark-submit -m tessera.jobs intake          --input DIR --output DIR [--watch] [--files]

``--input`` is a folder of Parquet tables named after the source tables
(or, for the visit load, the visit CSV itself). ``--output`` is a folder on
shared storage; each job writes its tables there. The streaming jobs keep
their checkpoint under ``--output`` and resume from it when started again;
with ``--watch`` they keep running, otherwise they stop once everything
present has been processed.
"""

from __future__ import annotations

import argparse

from tessera.session import apply_job_settings, build_session


def _visit_load(spark, args):
    from tessera.plans import visits
    from tessera.sources.tables import read_table
    if args.input.lower().endswith(".csv"):
        raw = visits.read_visit_csv(spark, args.input)
    else:
        raw = read_table(spark, args.input, "visit_log")
    visits.visit_log_load_job(spark, raw, args.output).write.mode("errorifexists").parquet(
        f"{args.output}/loaded_visits")


def _warehouse_load(spark, args):
    from tessera.plans import warehouse
    counts = warehouse.warehouse_load_job(spark, args.input, args.output)
    counts.write.mode("errorifexists").parquet(f"{args.output}/load_counts")


def _sales_load(spark, args):
    from tessera.plans.sales_loads import load_sales_job
    load_sales_job(spark, args.input, args.output, args.since, args.before)


def _daily_revenue(spark, args):
    from tessera.streaming.daily_revenue import DailyRevenue, run_daily_revenue_stream, visit_stream
    q = run_daily_revenue_stream(visit_stream(spark, args.input), DailyRevenue(spark, args.output), available_now=not args.watch)
    if args.watch:
        q.awaitTermination()


def _line_totals(spark, args):
    from tessera.sources.tables import read_table
    from tessera.streaming.line_totals import LineTotalsState, run_line_totals_stream
    state = LineTotalsState(spark, args.output, read_table(spark, args.input, "shop_order_lines"),
                            read_table(spark, args.input, "shop_orders"),
                            read_table(spark, args.input, "shop_products"))
    q = run_line_totals_stream(spark, args.changes, state, available_now=not args.watch)
    if args.watch:
        q.awaitTermination()


def _intake(spark, args):
    from tessera.sources.files import stream_files
    from tessera.streaming.intake import IntakeState, intake_table_stream, run_intake_stream
    stream = stream_files(spark, args.input) if args.files else intake_table_stream(spark, args.input)
    q = run_intake_stream(spark, stream, IntakeState(spark, args.output), available_now=not args.watch)
    if args.watch:
        q.awaitTermination()


JOBS = {"visit-load": _visit_load, "warehouse-load": _warehouse_load, "sales-load": _sales_load,
        "daily-revenue": _daily_revenue, "line-totals": _line_totals, "intake": _intake}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--changes", help="folder the line changes arrive in (line-totals)")
    parser.add_argument("--since", help="look only at sales from this time on (sales-load)")
    parser.add_argument("--before", help="look only at sales before this time (sales-load)")
    parser.add_argument("--watch", action="store_true", help="keep a streaming job running")
    parser.add_argument("--files", action="store_true", help="intake reads raw files, not a table")
    parser.add_argument("--master", help="Spark master when not started by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session("tessera-" + args.job, master=args.master)
    apply_job_settings(spark)
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()

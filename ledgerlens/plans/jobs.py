"""Batch jobs with input and output locations, and a command line.

    python -m ledgerlens.plans.jobs clean    --input IN --output OUT
    python -m ledgerlens.plans.jobs summary  --input OUT/clean_ledger --output OUT2
    python -m ledgerlens.plans.jobs overview --input OUT/clean_ledger --output OUT3 [--ledgers 1,2]
    python -m ledgerlens.plans.jobs trends   --input OUT/clean_ledger --output OUT4
    python -m ledgerlens.plans.jobs dashboard --input IN --output OUT5

``IN`` is a folder of raw upload tables (``ledger_lines.parquet``,
``ledger_uploads.parquet``); the next three jobs read the clean ledger the first
one writes. ``dashboard`` builds, checks and publishes all tables of the dashboard.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, periods, report, summary, trends
from ledgerlens.plans.dashboard import build_dashboard
from ledgerlens.sources.tables import LedgerTables


def _write(df: DataFrame, path: str) -> None:
    # Output locations must be new: a job never replaces data it did not write.
    df.write.mode("errorifexists").parquet(path)


def run_cleaning(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Clean the raw lines of ``input_dir`` into three tables under ``output_dir``.

    ``clean_ledger``: valid lines of current uploads (see ``cleaning.write_ledger``);
    ``rejected_lines``: the quarantine; ``upload_validation``: the report. Each table
    reads the raw lines anew: for the quarantine, Spark checks them before anything
    is shuffled, which costs less than keeping all parsed lines.
    """
    t = LedgerTables(spark, input_dir)
    cleaning.write_ledger(cleaning.clean_ledger(t.lines(), t.uploads()), f"{output_dir}/clean_ledger")
    _write(cleaning.rejected_lines(t.lines(), t.uploads()), f"{output_dir}/rejected_lines")
    _write(cleaning.upload_validation(t.lines(), t.uploads()), f"{output_dir}/upload_validation")


def _ledger(spark: SparkSession, clean_dir: str, ledgers: Iterable[int] | None = None) -> DataFrame:
    ledger = spark.read.parquet(clean_dir)
    if ledgers is not None:
        # Every figure is per ledger, so choosing ledgers at the input is exact.
        ledger = ledger.filter(F.col("ledger_id").isin(*sorted(set(int(x) for x in ledgers))))
    return ledger


def run_monthly_summary(spark: SparkSession, clean_dir: str, output_dir: str) -> None:
    """Write the monthly summary table of a clean ledger."""
    _write(summary.monthly_summary(_ledger(spark, clean_dir)), output_dir)


def run_period_overview(spark: SparkSession, clean_dir: str, output_dir: str,
                        ledgers: Iterable[int] | None = None) -> None:
    """Write the yearly-summary page for the chosen ledgers (all when ``None``)."""
    ledger = _ledger(spark, clean_dir, ledgers)
    frame = periods.period_frame(periods.year_facts(summary.monthly_summary(ledger)))
    _write(report.period_overview(frame), output_dir)


def run_trends(spark: SparkSession, clean_dir: str, output_dir: str) -> None:
    """Write the flagship income-against-spending table with trend lines."""
    _write(trends.income_vs_expenses(_ledger(spark, clean_dir)), output_dir)


def main(argv: list[str] | None = None) -> None:
    from ledgerlens.session import build_session

    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("job", choices=["clean", "summary", "overview", "trends", "dashboard"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--ledgers", default=None, help="comma-separated ledger ids")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "clean":
        run_cleaning(spark, args.input, args.output)
    elif args.job == "summary":
        run_monthly_summary(spark, args.input, args.output)
    elif args.job == "overview":
        ledgers = [int(x) for x in args.ledgers.split(",")] if args.ledgers else None
        run_period_overview(spark, args.input, args.output, ledgers)
    elif args.job == "dashboard":
        build_dashboard(spark, args.input, args.output).show(truncate=False)
    else:
        run_trends(spark, args.input, args.output)


if __name__ == "__main__":
    main()

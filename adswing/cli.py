"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adswing.operators.feeds import StaleFeedsError
from adswing.periods import Periods
from adswing.plans import budget
from adswing.plans.biweekly import run_biweekly_report
from adswing.plans.briefing import run_weekly_briefing
from adswing.plans.cohort import run_cohort_report
from adswing.plans.extracts import ExtractTables
from adswing.plans.history import Backfill
from adswing.plans.linking import read_relinked
from adswing.plans.restatement import PublishedHistory
from adswing.plans.reviews import (
    StopAudit,
    run_follow_up,
    run_spend_shifts,
    run_stop_timeline,
)
from adswing.plans.weekly import run_weekly_report
from adswing.queries.catalog import QUERIES
from adswing.queries.settings import Settings
from adswing.rules import CohortTokens, Rules
from adswing.session import build_session
from adswing.sources.catalog import DATABASE
from adswing.sources.csv_files import read_extract_folder
from adswing.sources.csv_tables import MalformedCsvError, load_csv, write_csv
from adswing.sources.schemas import REPORT_INPUTS, WEEKLY_INPUTS, SchemaError
from adswing.sources.tables import Tables, read_validated_tables
from adswing.streaming.bundle_totals import BundleTotals
from adswing.streaming.edit_state import EditState
from adswing.streaming.media_drilldown import MediaDrilldown
from adswing.streaming.runner import TriggerConfig
from adswing.streaming.weekly_flags import WeeklyFlags

# Exit codes from sysexits.h. They tell a scheduler whether a failure is retryable.
EXIT_BAD_DATA = 65
EXIT_RETRYABLE = 75

Command = Callable[[SparkSession, argparse.Namespace, Settings], None]

_STREAMS = {
    "weekly-flags": lambda spark, output, settings: WeeklyFlags(
        spark, output, settings.rules
    ),
    "media-drilldown": lambda spark, output, settings: MediaDrilldown(
        spark, output, settings.periods, settings.rules
    ),
    "bundle-totals": lambda spark, output, settings: BundleTotals(spark, output),
    "edit-state": lambda spark, output, settings: EditState(spark, output),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<28}{query.__doc__}")
        return 0

    try:
        tokens = CohortTokens(args.test_token, args.reuse_token)
        settings = Settings(args.run_date, args.days, Rules(**dict(args.rule)), tokens)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adswing").setLevel(logging.INFO)
    try:
        args.run(build_session(config=dict(args.conf)), args, settings)
    except (SchemaError, MalformedCsvError, StaleFeedsError) as input_error:
        print(f"adswing: {input_error}", file=sys.stderr)
        return (
            EXIT_RETRYABLE
            if isinstance(input_error, StaleFeedsError)
            else EXIT_BAD_DATA
        )
    return 0


def _run_weekly(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the Monday client report and print its output directory."""
    source = _resolve_source(spark, args, WEEKLY_INPUTS, settings.weeks)
    print(
        run_weekly_report(
            spark, source, args.output, settings.run_date, settings.rules
        ).folder
    )


def _run_briefing(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the human-readable Monday briefing and print its output directory."""
    source = _resolve_source(spark, args, WEEKLY_INPUTS, settings.weeks)
    print(
        run_weekly_briefing(
            spark, source, args.output, settings.run_date, settings.rules
        ).folder
    )


def _run_budget_plan(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the Monday budget plan and print its output directory."""
    source = _resolve_source(spark, args, budget.INPUT_TABLES, settings.weeks)
    print(
        budget.run_budget_plan(
            spark, source, args.output, settings.run_date, settings.rules
        ).folder
    )


def _run_budget_review(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Evaluate last Monday's budget reallocations against subsequent costs and print counts by verdict."""
    review = budget.run_budget_review(
        spark, args.input, args.output, settings.run_date, settings.rules
    )
    _print_counts(review.table("moves"), "verdict")


def _run_publish(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Publish a week under fixed table names. If already published, restate it and print counts of flag changes."""
    history = PublishedHistory(spark, args.output, args.database)
    if history.is_published(settings.weeks):
        _print_counts(
            history.restate(args.input, settings.weeks, rules=settings.rules), "change"
        )
    else:
        print(history.publish(args.input, settings.weeks, rules=settings.rules).folder)


def _run_follow_up(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the follow-up report on last Monday's recommendations and print its output directory."""
    print(
        run_follow_up(
            spark, args.input, args.output, settings.run_date, settings.rules
        ).folder
    )


def _run_audit_stops(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Audit every logged stop against delivery data and print counts by verdict."""
    _print_counts(StopAudit(spark, args.output).run(args.input), "verdict")


def _run_date_stops(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Infer stop dates from daily spend, count unlogged stops, and compare the dates with the change log."""
    report = run_stop_timeline(
        spark, args.input, args.output, settings.periods, settings.rules
    )
    _print_counts(report.table("stops"), "source")
    report.unstamped("agreement").orderBy("detail_type").show()


def _run_date_shifts(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Detect and count campaign spend starts, increases, cuts and stops, and compare the dates with the change log."""
    report = run_spend_shifts(
        spark, args.input, args.output, settings.periods, settings.rules
    )
    _print_counts(report.table("shifts"), "change")
    report.unstamped("agreement").orderBy("object_type", "field", "intent").show()


def _run_biweekly(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the biweekly report and print its output directory."""
    source = _resolve_source(spark, args, REPORT_INPUTS, settings.periods)
    print(
        run_biweekly_report(
            spark, source, args.output, settings.periods, settings.rules
        ).folder
    )


def _run_cohort(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write the cohort report and print its output directory."""
    report = run_cohort_report(
        spark,
        args.input,
        args.output,
        settings.run_date,
        settings.tokens,
        settings.rules,
    )
    print(report.folder)


def _run_backfill(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Backfill unpublished weeks up to the run date."""
    backfill = Backfill(spark, args.output, settings.run_dates(back=args.weeks - 1))
    backfill.start(args.input, settings.rules, args.max_runs)
    backfill.ledger().orderBy("run_date").show(args.weeks, truncate=False)


def _run_load(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Load CSV extracts into tables and print the stored and rejected counts."""
    if args.csv or args.multiline:
        lines_df = read_extract_folder(spark, args.input, args.multiline)
    else:
        lines_df = read_validated_tables(spark, args.input, ["extract_lines"])[
            "extract_lines"
        ]
    tables = ExtractTables(spark, args.output)
    result = tables.restate(lines_df) if args.restate else tables.ingest(lines_df)
    print(f"stored={result.stored.count()} rejected_lines={result.rejected.count()}")


def _run_import_csv(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Convert a directory of CSV files with headers to Parquet, or report the location of the first parse error."""
    load_csv(
        spark, args.input, StructType.fromDDL(args.columns)
    ).complete().write.parquet(args.output)


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Run a streaming job that updates a table as input files arrive."""
    job = _STREAMS[args.name](spark, args.output, settings)
    job.start(
        args.input, TriggerConfig(args.every, args.files_per_batch)
    ).awaitTermination()


def _run_query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write a predefined query's result as Parquet or CSV, or show its first rows."""
    result_df = QUERIES[args.name](spark, args.input, settings)
    if not args.output:
        result_df.show(truncate=False)
    elif args.csv:
        write_csv(result_df, args.output)
    else:
        result_df.write.parquet(args.output)


def _resolve_source(
    spark: SparkSession,
    args: argparse.Namespace,
    table_names: Sequence[str],
    periods: Periods,
) -> str | Tables:
    return (
        read_relinked(spark, args.input, table_names, periods)
        if args.relink
        else args.input
    )


def _print_counts(df: DataFrame, column: str) -> None:
    print(
        *(
            f"{value}={count}"
            for value, count in sorted(df.groupBy(column).count().collect())
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adswing", description="Explain swings in app-install advertising."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=needs_output, help="folder for the results"
        )
        _add_settings_args(subparser)
        return subparser

    reports = {
        "weekly": _run_weekly,
        "briefing": _run_briefing,
        "budget-plan": _run_budget_plan,
        "biweekly": _run_biweekly,
    }
    for name, handler in reports.items():
        add_command(name, handler).add_argument(
            "--relink",
            action="store_true",
            help="link names that differ in case or padding",
        )
    add_command("budget-review", _run_budget_review)
    add_command("follow-up", _run_follow_up)
    add_command("audit-stops", _run_audit_stops)
    add_command("date-stops", _run_date_stops)
    add_command("date-shifts", _run_date_shifts)
    add_command("cohort", _run_cohort)
    add_command("publish", _run_publish).add_argument(
        "--database", default=DATABASE, help="where the table names go"
    )
    add_command("import-csv", _run_import_csv).add_argument(
        "--columns", required=True, help="such as 'name string, spend double'"
    )

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument(
        "--weeks",
        type=_parse_positive_int,
        required=True,
        help="how many weeks to cover",
    )
    backfill.add_argument(
        "--max-runs",
        type=_parse_positive_int,
        help="stop after settling this many weeks",
    )

    load = add_command("load", _run_load)
    load.add_argument(
        "--csv",
        action="store_true",
        help="the input folder holds CSV files, not tables",
    )
    load.add_argument(
        "--multiline",
        action="store_true",
        help="the same, and quoted fields may hold line breaks",
    )
    load.add_argument(
        "--restate",
        action="store_true",
        help="update campaign_daily instead of adding records",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=_parse_positive_int,
        help="take in at most this many files at a time",
    )

    query = add_command("query", _run_query, needs_output=False)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help="see 'list'")
    query.add_argument(
        "--csv",
        action="store_true",
        help="write CSV files that import-csv loads without loss",
    )
    return parser


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument_group("settings").add_argument
    today = datetime.now(UTC).date()
    tokens = CohortTokens()
    add_option(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="report up to the Saturday before this day",
    )
    add_option(
        "--days",
        type=_parse_positive_int,
        default=14,
        help="length of a period, where the job isn't weekly",
    )
    add_option(
        "--rule",
        type=_rule,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a threshold",
    )
    add_option(
        "--test-token",
        default=tokens.test,
        help="marks the names of the cohort's test campaigns",
    )
    add_option(
        "--reuse-token",
        default=tokens.reuse,
        help="marks the names of the cohort's reuse campaigns",
    )
    add_option(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a Spark setting",
    )


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number from 1")
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _rule(text: str) -> tuple[str, float]:
    name, value = _parse_key_value(text)
    field_types = {
        field.name: int if field.type == "int" else float for field in fields(Rules)
    }
    if name not in field_types:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(field_types)}")
    return name, field_types[name](value)

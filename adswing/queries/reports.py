"""Queries that preview the jobs that persist output: each writes to a scratch directory and returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.plans import biweekly, briefing, budget, cohort, reviews, weekly
from adswing.plans.extracts import ExtractTables
from adswing.plans.history import Backfill
from adswing.queries.settings import DEFAULTS, Settings
from adswing.session import make_scratch_path
from adswing.sources.reports import ReportRun
from adswing.sources.tables import read_validated_tables


def biweekly_attribution_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the biweekly report and return one row per flagged segment, with drivers for the largest segments."""
    output_dir = make_scratch_path(spark, "report")
    report = biweekly.run_biweekly_report(
        spark, data_dir, output_dir, settings.periods, settings.rules
    )
    return biweekly.build_biweekly_digest(report)


def weekly_client_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly report and return one row per flagged segment, with its client summary and graded evidence."""
    output_dir = make_scratch_path(spark, "report")
    report = weekly.run_weekly_report(
        spark, data_dir, output_dir, settings.run_date, settings.rules
    )
    return weekly.build_weekly_digest(report)


def weekly_client_briefing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly briefing and return one row per line of HTML, organised by country."""
    output_dir = make_scratch_path(spark, "report")
    report = briefing.run_weekly_briefing(
        spark, data_dir, output_dir, settings.run_date, settings.rules
    )
    return report.unstamped("lines")


def weekly_budget_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly budget plan and return one row per spend reallocation from a costly event to a cheaper one."""
    return _run_budget_plan(spark, data_dir, settings).unstamped("moves")


def planned_event_budgets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly budget plan and return one row per event, with its spend before and after reallocation."""
    return _run_budget_plan(spark, data_dir, settings).unstamped("budgets")


def budget_plan_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each reallocation in last week's budget plan is still beneficial at the costs observed since."""
    output_dir = make_scratch_path(spark, "report")
    return budget.run_budget_review(
        spark, data_dir, output_dir, settings.run_date, settings.rules
    ).unstamped("moves")


def stop_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer stop dates from daily spend and return one row per stopped object, marking stops found in the edit log."""
    return _stops(spark, data_dir, settings).unstamped("stops")


def stop_date_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stop dates inferred from daily spend with the logged stops, returning one row per object type."""
    return _stops(spark, data_dir, settings).unstamped("agreement")


def spend_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spend change points and return one row per campaign and interval of stable spend."""
    return _shifts(spark, data_dir, settings).unstamped("levels")


def spend_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spend change points and return one row per campaign start, increase, cut or stop, with any logged edit."""
    return _shifts(spark, data_dir, settings).unstamped("shifts")


def shift_date_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spend change points and count, per edit type, the logged edits detected from spend alone."""
    return _shifts(spark, data_dir, settings).unstamped("agreement")


def action_follow_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each spend cut recommended last week was logged and whether spend fell."""
    output_dir = make_scratch_path(spark, "report")
    return reviews.run_follow_up(
        spark, data_dir, output_dir, settings.run_date, settings.rules
    ).unstamped("actions")


def stopped_spend_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit every logged pause, block and removal and return one row per stop, with spend incurred while stopped."""
    return reviews.StopAudit(spark, make_scratch_path(spark, "report")).run(data_dir)


def cohort_weekly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the cohort report and return one row per country, campaign and top creative."""
    output_dir = make_scratch_path(spark, "report")
    report = cohort.run_cohort_report(
        spark, data_dir, output_dir, settings.run_date, settings.tokens, settings.rules
    )
    return cohort.build_cohort_digest(report)


def weekly_report_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a partial backfill around the run date, resume it, and return one row per run with its outcome."""
    output_dir = make_scratch_path(spark, "report")
    for max_runs in (2, None):
        backfill = Backfill(spark, output_dir, settings.backfill_dates)
        backfill.start(data_dir, settings.rules, max_runs)
    return backfill.ledger()


def ingest_metric_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the CSV extracts, quarantining malformed records, and return one row per loaded line."""
    extract_tables = ExtractTables(spark, make_scratch_path(spark, "extracts"))
    extract_tables.ingest(
        read_validated_tables(spark, data_dir, ["extract_lines"])["extract_lines"]
    )
    return extract_tables.records.read()


def _run_budget_plan(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ReportRun:
    return budget.run_budget_plan(
        spark,
        data_dir,
        make_scratch_path(spark, "report"),
        settings.run_date,
        settings.rules,
    )


def _stops(spark: SparkSession, data_dir: str, settings: Settings) -> ReportRun:
    return reviews.run_stop_timeline(
        spark,
        data_dir,
        make_scratch_path(spark, "report"),
        settings.periods,
        settings.rules,
    )


def _shifts(spark: SparkSession, data_dir: str, settings: Settings) -> ReportRun:
    return reviews.run_spend_shifts(
        spark,
        data_dir,
        make_scratch_path(spark, "report"),
        settings.periods,
        settings.rules,
    )

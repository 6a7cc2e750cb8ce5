"""Operational reviews: recommendation follow-up, verification of logged stops, and detection of unlogged changes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.dates import between_utc
from adswing.operators import advice, cuts, delivery, shifts, stops, timeline
from adswing.periods import Periods
from adswing.plans.attribution import ASSESSMENT_MATERIALIZED_STEPS, Attribution
from adswing.relational.frames import cast_decimals_to_double
from adswing.rules import Rules
from adswing.session import run_concurrently, materialize
from adswing.sources.keyed import KeyedTable
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import DELIVERY_FACTS, WEEKLY_INPUTS
from adswing.sources.tables import Tables, read_validated_tables

FOLLOW_UP_REPORT_NAME = "follow_up"
STOP_TIMELINE_REPORT_NAME = "stop_timeline"
SPEND_SHIFTS_REPORT_NAME = "spend_shifts"


def run_follow_up(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Compare actuals for the last full week before ``run_date`` with the recommendations issued on its Monday.

    A schema mismatch or stale feeds fail the run before anything is written. The single output table, ``actions``,
    replaces only the output of a previous run for the same week.
    """
    weeks = Periods.weeks_before(run_date)
    issue_date = weeks.curr_start + timedelta(1)
    prev_weeks = Periods.weeks_before(issue_date)
    tables = read_validated_tables(
        spark, source, WEEKLY_INPUTS, prev_weeks.through(weeks)
    )
    attribution = Attribution(tables, weeks, rules)
    attribution.require_coverage()
    prev_attribution = Attribution(
        tables, prev_weeks, rules, store=ASSESSMENT_MATERIALIZED_STEPS
    )

    outcomes = cuts.evaluate_action_outcomes(
        materialize(advice.recommended_actions(prev_attribution.assessment, rules)),
        prev_attribution.measured_bridge.links,
        delivery.compute_member_subtotals(
            tables, attribution.periods, prune=prev_attribution.measured_bridge.prune
        ),
        attribution.edits.filter(
            between_utc("edited_at", issue_date, attribution.periods.curr_end)
        ),
        attribution.comparison,
        rules,
    )
    return ReportStore(spark, output_dir, FOLLOW_UP_REPORT_NAME).publish(
        attribution.periods, {"actions": outcomes}, generated
    )


def run_stop_timeline(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    periods: Periods,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish the periods' ``stops`` timeline and its ``agreement`` with the edit log, replacing any previous run."""
    tables = read_validated_tables(
        spark, source, (*DELIVERY_FACTS, "edit_history"), periods
    )
    detected_stops = stops.find_stops(
        stops.aggregate_daily_spend(tables, periods),
        delivery.CAMPAIGN_OBJECT_KEYS,
        periods.curr_end,
        rules,
    )
    logged_stops = stops.get_logged_stop_days(tables["edit_history"], periods, rules)
    detected_stops, logged_stops = run_concurrently(
        spark, materialize, (detected_stops, logged_stops)
    )
    outputs = {
        "stops": stops.stop_timeline(detected_stops, logged_stops, rules),
        "agreement": stops.compute_stop_date_agreement(
            detected_stops, logged_stops, periods, rules
        ),
    }
    return ReportStore(spark, output_dir, STOP_TIMELINE_REPORT_NAME).publish(
        periods, outputs, generated
    )


def run_spend_shifts(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    periods: Periods,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish campaign spend ``levels``, the ``shifts`` between them, and their ``agreement`` with the edit log."""
    tables = read_validated_tables(
        spark, source, ("delivery_core", "edit_history"), periods
    )
    levels = shifts.detect_spend_levels(
        shifts.aggregate_daily_campaign_spend(tables["delivery_core"], periods),
        periods,
        rules,
    )
    logged_changes = shifts.get_logged_changes(tables["edit_history"], periods, rules)
    levels, logged_changes = run_concurrently(
        spark, materialize, (levels, logged_changes)
    )
    detected_changes = shifts.detect_level_changes(levels, rules)
    outputs = {
        "levels": cast_decimals_to_double(levels),
        "shifts": shifts.spend_shifts(detected_changes, logged_changes, rules),
        "agreement": shifts.compute_shift_date_agreement(
            detected_changes, logged_changes, periods, rules
        ),
    }
    return ReportStore(spark, output_dir, SPEND_SHIFTS_REPORT_NAME).publish(
        periods, outputs, generated
    )


class StopAudit:
    """The audit table for all logged pauses, blocks and removals."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._stops = KeyedTable(spark, f"{output_dir}/stop_audit", ["edit_id"])

    def run(self, source: str | Tables) -> DataFrame:
        """Validate the input schemas, audit the full edit log, and overwrite the previous result."""
        tables = read_validated_tables(
            self._spark, source, (*DELIVERY_FACTS, "edit_history")
        )
        return self._stops.upsert(timeline.audit_stopped_spend(tables), replace=True)

    def read(self) -> DataFrame:
        """Read the result of the latest completed run."""
        return self._stops.read()

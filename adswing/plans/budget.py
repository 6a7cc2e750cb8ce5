"""The Monday budget plan: reallocations between events in each flagged segment, and a review of their outcomes."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession

from adswing.functions.expressions import literal
from adswing.operators import budgets, delivery
from adswing.periods import Periods
from adswing.plans.attribution import DIAGNOSIS_MATERIALIZED_STEPS, Attribution
from adswing.relational.frames import cast_decimals_to_double
from adswing.rules import Rules
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import CAMPAIGN_FEEDS, REGION_FEEDS
from adswing.sources.tables import Tables, read_validated_tables

REPORT_NAME = "budget_plan"
REVIEW_REPORT_NAME = "budget_review"
INPUT_TABLES = (*REGION_FEEDS, *CAMPAIGN_FEEDS, "delivery_core")

log = logging.getLogger(__name__)


def run_budget_plan(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish the budget ``moves`` and resulting ``budgets``, based on the last full week before ``run_date``.

    ``source`` is the input directory or the opened tables. A schema mismatch or stale feeds fail the run before
    anything is written. Only a previous plan for the same week is replaced.
    """
    weeks = Periods.weeks_before(run_date)
    tables = read_validated_tables(spark, source, INPUT_TABLES, weeks)
    attribution = Attribution(
        tables,
        weeks,
        rules,
        kinds=["campaign"],
        store=DIAGNOSIS_MATERIALIZED_STEPS | {"plannable_events"},
    )
    attribution.require_coverage()

    moves = budgets.plan_budget_moves(attribution.plannable_events, rules)
    outputs = {
        "moves": cast_decimals_to_double(moves.drop("cut")),
        "budgets": budgets.compute_event_budgets(attribution.plannable_events, moves),
    }
    dated_outputs = {
        name: df.selectExpr(f"{literal(run_date)} AS run_date", "*")
        for name, df in outputs.items()
    }
    report = ReportStore(spark, output_dir, REPORT_NAME).publish(
        weeks, dated_outputs, generated
    )
    log.info("stored %s", report.folder)
    return report


def run_budget_review(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Compare actuals for the last full week before ``run_date`` with the ``moves`` planned from the prior week.

    The plan is recomputed, so no stored plan is required and other rules can be backtested. A schema mismatch or
    stale feeds fail the run before anything is written. Only a previous review for the same week is replaced.
    """
    weeks = Periods.weeks_before(run_date)
    prev_weeks = Periods.weeks_before(weeks.curr_start)
    tables = read_validated_tables(
        spark, source, INPUT_TABLES, prev_weeks.through(weeks)
    )
    Attribution(tables, weeks, rules).require_coverage()
    prev_attribution = Attribution(
        tables,
        prev_weeks,
        rules,
        kinds=["campaign"],
        store=DIAGNOSIS_MATERIALIZED_STEPS | {"plannable_events"},
    )

    bridge = prev_attribution.measured_bridge
    campaign_actuals = bridge.credit(
        delivery.compute_member_subtotals(
            tables, weeks, prev_attribution.kinds, bridge.prune
        )
    )
    reviewed_moves = budgets.review_moves(
        budgets.plan_budget_moves(prev_attribution.plannable_events, rules),
        campaign_actuals,
    )
    return ReportStore(spark, output_dir, REVIEW_REPORT_NAME).publish(
        weeks, {"moves": reviewed_moves}, generated
    )

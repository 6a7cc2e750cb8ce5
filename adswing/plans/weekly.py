"""The Monday client report: last week's metric changes, explained using market trends and the edit log."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import advice, diagnosis, display, edits, summary
from adswing.operators.feeds import SEGMENT
from adswing.operators.market import COMPARISON_COLUMNS, COMPETITION_CHECK_COLUMNS
from adswing.periods import Periods
from adswing.plans.attribution import ASSESSMENT_MATERIALIZED_STEPS, Attribution
from adswing.relational.frames import aggregate, look_up, project
from adswing.rules import Rules
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import WEEKLY_INPUTS
from adswing.sources.tables import Tables, read_validated_tables

REPORT_NAME = "weekly"

log = logging.getLogger(__name__)


def run_weekly_report(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish the report for the last full week before ``run_date``, drilling into every flagged segment.

    ``source`` is the input directory or the opened tables. A schema mismatch or stale feeds fail the run
    before anything is written. Only a previous run for the same week is replaced.
    """
    weeks = Periods.weeks_before(run_date)
    tables = read_validated_tables(spark, source, WEEKLY_INPUTS, weeks)
    attribution = Attribution(
        tables,
        weeks,
        rules,
        store=ASSESSMENT_MATERIALIZED_STEPS | {"assessment", "edits"},
    )
    attribution.require_coverage()

    attribution.build_together("triggered", "edits")
    attribution.build_together("assessment", "ranked_flags", "spend_cuts")

    flags = attribution.ranked_flags
    conclusions = diagnosis.conclusions(attribution.assessment, rules)
    outputs = {
        "flags": flags,
        "details": attribution.details,
        "diagnosis": diagnosis.build_segment_diagnosis(conclusions),
        "market": attribution.assessment.select(
            *SEGMENT, *COMPARISON_COLUMNS, *COMPETITION_CHECK_COLUMNS
        ),
        "matched_edits": edits.match_edits(attribution.details, attribution.edits),
        "budget_changes": edits.get_budget_changes(
            attribution.details, attribution.edits, rules
        ),
        "graded_evidence": edits.evidence_grade(
            attribution.assessment, attribution.edits
        ),
        "actions": advice.recommended_actions(attribution.assessment, rules),
        "client_summaries": advice.client_summary(
            attribution.assessment, rules, attribution.answers(SEGMENT)
        ),
        "summary": summary.summary_by_filter(attribution.flags, rules),
        "overview": display.overview_table(flags, rules),
        "detail_table": display.detail_table(attribution.details, rules),
        "segment_report": display.segment_report(
            conclusions, attribution.details, rules
        ),
    }
    report = ReportStore(spark, output_dir, REPORT_NAME).publish(
        weeks, outputs, generated
    )
    log.info("stored %s", report.folder)
    return report


def build_weekly_digest(report: ReportRun) -> DataFrame:
    """Return one row per flagged segment in a published report, with its summary and evidence counts by grade."""
    digest = project(
        report.table("flags"),
        [
            *SEGMENT,
            "next_day(curr_end, 'Monday') AS run_date",
            "mode",
            "cpi_chg_pct",
            "dnu_chg_pct",
        ],
    )
    summaries = report.table("client_summaries").select(
        *(*SEGMENT, "dnu_factor", "cpi_cause", "event_name", "media_name"),
        *("market_cpi_chg_pct", "cpi_gap_pp", "actions", "summary"),
    )
    detail_counts = aggregate(report.table("details"), SEGMENT, detail_rows="count(*)")
    grade_count_exprs = {
        grade: f"count_if(grade = '{grade}')" for grade in edits.GRADES
    }
    for lookup in (
        summaries,
        detail_counts,
        aggregate(report.table("graded_evidence"), SEGMENT, **grade_count_exprs),
    ):
        digest = look_up(digest, lookup, SEGMENT, "left")
    return digest.fillna(0, ["detail_rows", *edits.GRADES])

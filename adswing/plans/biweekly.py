"""The biweekly report: all flagged segments, with a drill-down into the largest."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import diagnosis, display, segments, summary
from adswing.operators.feeds import SEGMENT, segment_key
from adswing.periods import Periods
from adswing.plans.attribution import Attribution
from adswing.relational.frames import aggregate, look_up
from adswing.rules import Rules
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import REPORT_INPUTS
from adswing.sources.tables import Tables, read_validated_tables

REPORT_NAME = "biweekly"

log = logging.getLogger(__name__)


def run_biweekly_report(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    periods: Periods,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Validate the inputs, then build and publish the report, replacing any previous run for the same period.

    ``source`` is the input directory or the opened tables. A schema mismatch or stale feeds fail the run
    before anything is written.
    """
    tables = read_validated_tables(spark, source, REPORT_INPUTS, periods)
    materialized_steps = {"triggered", "details", "conclusions"}
    attribution = Attribution(
        tables, periods, rules, top_only=True, store=materialized_steps
    )
    attribution.require_coverage()

    flags = segments.rank_flagged_segments(attribution.flags)
    outputs = {
        "flags": segments.mark_top_segments(
            segment_key(flags), attribution.top_segments, "drilled"
        ),
        "details": attribution.details,
        "diagnosis": diagnosis.build_segment_diagnosis(attribution.conclusions),
        "summary": summary.summary_by_filter(attribution.flags, rules),
        "overview": display.overview_table(flags, rules),
        "detail_table": display.detail_table(attribution.details, rules),
        "segment_report": display.segment_report(
            attribution.conclusions, attribution.details, rules
        ),
    }
    report = ReportStore(spark, output_dir, REPORT_NAME).publish(
        periods, outputs, generated
    )

    counts = summary.compute_run_counts(
        report.table("flags"), report.table("details")
    ).first()
    log.info(
        "stored %s: flags=%d detail_rows=%d",
        report.folder,
        counts.flags,
        counts.detail_rows,
    )
    return report


def build_biweekly_digest(report: ReportRun) -> DataFrame:
    """Return one row per flagged segment in a published report, with its drivers and conclusion."""
    detail_counts = aggregate(report.table("details"), SEGMENT, detail_rows="count(*)")
    diagnosis_columns = (
        *diagnosis.DRIVER_COLUMNS,
        "reason_kinds",
        "evidence_kinds",
        "headline",
    )
    flags = report.table("flags").select(
        *(*SEGMENT, "curr_end", "position", "trigger_metric"),
        *("cpi_chg_pct", "dnu_chg_pct", "mode", "drilled"),
    )
    flags_with_counts = look_up(flags, detail_counts, SEGMENT, "left").fillna(
        0, ["detail_rows"]
    )
    return look_up(
        flags_with_counts,
        report.table("diagnosis").select(*SEGMENT, *diagnosis_columns),
        SEGMENT,
    )

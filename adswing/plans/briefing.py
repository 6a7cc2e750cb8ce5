"""The Monday briefing: a human-readable report by country, with graded evidence, safe to embed in HTML."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession

from adswing.functions.expressions import literal
from adswing.operators import countries, diagnosis, display, summary
from adswing.operators.display import EscapeMode
from adswing.periods import Periods
from adswing.plans.attribution import EVIDENCE_MATERIALIZED_STEPS, Attribution
from adswing.rules import Rules
from adswing.session import materialize
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import WEEKLY_INPUTS
from adswing.sources.tables import Tables, read_validated_tables

REPORT_NAME = "briefing"

log = logging.getLogger(__name__)


def run_weekly_briefing(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish the client briefing for the last full week before ``run_date``.

    ``source`` is the input directory or the opened tables. A schema mismatch or stale feeds fail the run before
    anything is written. Only a previous briefing for the same week is replaced. The display tables ``overview``,
    ``detail_table`` and ``lines`` are HTML-escaped; the others contain plain text.
    """
    weeks = Periods.weeks_before(run_date)
    materialized_steps = EVIDENCE_MATERIALIZED_STEPS | {
        "segment_sums",
        "graded_evidence",
        "plannable_events",
        "worded_actions",
    }
    attribution = Attribution(
        read_validated_tables(spark, source, WEEKLY_INPUTS, weeks),
        weeks,
        rules,
        store=materialized_steps,
    )
    attribution.require_coverage()

    attribution.build_together("triggered", "edits")
    attribution.build_together("assessment", "ranked_flags", "spend_cuts")
    attribution.build_together("worded_actions", "graded_evidence")

    flags = attribution.ranked_flags
    actions = attribution.worded_actions
    summaries = materialize(
        countries.country_summary(
            attribution.assessment, actions, attribution.segment_sums, rules
        )
    )
    segment_report = display.segment_report(
        diagnosis.conclusions(attribution.assessment, rules),
        attribution.details,
        rules,
        EscapeMode.NOTHING,
    )
    lines = display.build_briefing_lines(
        summaries, actions, flags, segment_report, attribution.graded_evidence
    )
    outputs = {
        "country_summaries": summaries,
        "country_actions": actions,
        "graded_evidence": attribution.graded_evidence,
        "summary": summary.summary_by_filter(attribution.flags, rules),
        "overview": display.overview_table(flags, rules, EscapeMode.EVERYTHING),
        "detail_table": display.detail_table(
            attribution.details, rules, EscapeMode.EVERYTHING
        ),
        "lines": lines.selectExpr(f"{literal(run_date)} AS run_date", "*"),
    }
    report = ReportStore(spark, output_dir, REPORT_NAME).publish(
        weeks, outputs, generated
    )
    log.info("stored %s", report.folder)
    return report

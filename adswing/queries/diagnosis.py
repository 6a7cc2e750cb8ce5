"""Queries that diagnose changes in flagged segments and format the report tables as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import (
    diagnosis,
    display,
    drilldown,
    drivers,
    mechanisms,
    segments,
)
from adswing.operators.compare import period_columns
from adswing.operators.feeds import SEGMENT
from adswing.operators.members import SEGMENT_MEMBER
from adswing.queries.settings import DEFAULTS, Settings

_PICK = (*SEGMENT_MEMBER, "rank", "mode")


def volume_mechanism(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each flagged segment's DNU change as driven by spend or by cost per new user."""
    classified_df = mechanisms.volume_mechanism(
        settings.attribution(spark, data_dir).flags, settings.rules
    )
    return classified_df.select(
        *SEGMENT, "spend_chg_pct", "cpi_chg_pct", "dnu_chg_pct", "volume_code"
    )


def scale_mechanism(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify how scaling spend up or down affected each flagged segment's cost per new user."""
    classified_df = mechanisms.scale_mechanism(
        settings.attribution(spark, data_dir).flags, settings.rules
    )
    return classified_df.select(*SEGMENT, "mode", "spend_chg_pct", "scale_code")


def headline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a one-line conclusion for each flagged segment."""
    classified_df = mechanisms.volume_mechanism(
        settings.attribution(spark, data_dir).flags, settings.rules
    )
    headline_columns = ("headline_code", "before_text", "after_text", "change_text")
    volume_code_expr = "IF(mode = 'volume', volume_code, NULL) AS volume_code"
    return diagnosis.add_headline(classified_df).selectExpr(
        *SEGMENT, *headline_columns, volume_code_expr, "headline"
    )


def driver_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score how well each member and event explains its segment's change."""
    return settings.explanation(spark, data_dir).scores.select(*_PICK, "score")


def best_driver(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the event, campaign, exchange, creative and publisher app that best explain each segment's change."""
    metric_columns = (
        *period_columns("spend"),
        "curr_share",
        "share_chg_pp",
        "cpi_chg_pct",
        "cpm_chg_pct",
        "ipm_chg_pct",
    )
    return drivers.select_best_drivers(
        settings.explanation(spark, data_dir).scores.select(
            *_PICK, "score", *metric_columns
        )
    )


def suspected_exit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the largest stopped campaign, creative and publisher app whose prior CPI fits each segment's change."""
    run = settings.attribution(
        spark, data_dir, kinds=drivers.EXIT_TYPES, store={"triggered"}
    )
    members_df = drilldown.with_segment_context(run.details, run.flags)
    metric_columns = (
        *period_columns("spend"),
        "prev_share",
        "prev_cpi",
        "seg_prev_cpi",
    )
    return drivers.find_suspected_exits(
        members_df.select(*_PICK, *metric_columns), settings.rules
    )


def operation_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flagged segment's suspected blocks, removals or pauses, with their likely effect."""
    return diagnosis.build_operation_evidence(
        settings.explanation(spark, data_dir).findings, settings.rules
    )


def main_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the main reasons for each flagged segment's change."""
    return diagnosis.select_main_reasons(
        settings.explanation(spark, data_dir).findings, settings.rules
    )


def evidence_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the evidence lines supporting each flagged segment's conclusion, in display order."""
    return diagnosis.build_evidence_lines(
        settings.explanation(spark, data_dir).findings, settings.rules
    )


def segment_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one complete diagnosis per flagged segment: mode, drivers, reasons, evidence and headline."""
    return diagnosis.build_segment_diagnosis(
        settings.explanation(spark, data_dir).conclusions
    )


def overview_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each flagged segment as a row of the report's overview table."""
    ranked_flags_df = segments.rank_flagged_segments(
        settings.attribution(spark, data_dir).flags
    )
    return display.overview_table(ranked_flags_df, settings.rules)


def detail_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each flagged segment's top members as HTML-safe table rows."""
    return display.detail_table(
        settings.attribution(spark, data_dir).details, settings.rules
    )


def segment_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each flagged segment's report section as ordered lines, starting with the conclusion."""
    run = settings.explanation(spark, data_dir)
    return display.segment_report(run.conclusions, run.details, settings.rules)

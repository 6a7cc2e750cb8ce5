"""Queries for market comparison, edit log analysis and client recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import (
    advice,
    countries,
    delivery,
    edits,
    evidence,
    lift,
    market,
    timeline,
)
from adswing.operators.feeds import SEGMENT, union_campaign_feeds
from adswing.plans.attribution import EVIDENCE_MATERIALIZED_STEPS
from adswing.queries.settings import DEFAULTS, Settings
from adswing.sources.schemas import CAMPAIGN_FEEDS
from adswing.sources.tables import TableFolder, open_tables


def market_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each flagged segment's cost changes with the non-gaming market for its country and OS."""
    run = settings.attribution(spark, data_dir)
    cpm_changes_df = market.compute_client_cpm_changes(
        delivery.compute_member_subtotals(run.tables, run.periods, ["media"]),
        run.bridge,
    )
    comparison_df = market.market_comparison(
        run.flags, cpm_changes_df, run.market_trend
    )
    return comparison_df.select(*SEGMENT, *market.COMPARISON_COLUMNS)


def competition_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether media prices indicate increased competition for each flagged segment."""
    run = settings.attribution(
        spark, data_dir, kinds=["media"], store={"triggered", "core_subtotals"}
    )
    return run.competition_gate(run.flags).select(
        *SEGMENT, *market.COMPETITION_CHECK_COLUMNS
    )


def primary_cause(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify each flagged segment's dominant DNU factor (spend or cost) and the cause of its CPI change."""
    causes_df = advice.primary_cause(
        settings.market_analysis(spark, data_dir).assessment
    )
    return causes_df.select(
        *SEGMENT, "dnu_factor", "cpi_cause", "cause_kind", "cause_name"
    )


def match_edits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each drill-down member to the edits logged for it during the comparison periods."""
    run = settings.attribution(spark, data_dir)
    return edits.match_edits(run.details, run.edits)


def budget_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each top campaign's logged budget change, falling back to a signal inferred from spend."""
    run = settings.attribution(spark, data_dir, kinds=["campaign"])
    return edits.get_budget_changes(run.details, run.edits, settings.rules)


def edit_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare campaign spend and cost in the week before and the week after each logged edit."""
    tables = TableFolder(spark, data_dir)
    return edits.edit_effect(
        tables["edit_history"], tables["delivery_core"], settings.rules.edit_effect_days
    )


def evidence_grade(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade each driver and suspected exit as confirmed by the edit log, likely, or only correlated."""
    run = settings.explanation(spark, data_dir)
    return edits.evidence_grade(run.findings, run.edits)


def recommended_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return prioritised actions for each flagged segment, linked to the member that changed."""
    return advice.recommended_actions(
        settings.market_analysis(spark, data_dir).assessment, settings.rules
    )


def client_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a one-line client summary per flagged segment: cause, metrics, market comparison and actions."""
    return advice.client_summary(
        settings.market_analysis(spark, data_dir).assessment, settings.rules
    )


def country_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's contribution to its country's DNU and CPI changes, in percentage points."""
    segment_sums_df = settings.attribution(
        spark, data_dir, store={"segment_sums"}
    ).segment_sums
    return countries.country_contribution(segment_sums_df, settings.rules).select(
        *countries.CONTRIBUTION_COLUMNS
    )


def country_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return prioritised actions for each flagged country, with the share of its spend they affect."""
    return settings.market_analysis(spark, data_dir, "segment_sums").country_actions


def country_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a one-line summary per flagged country: overall changes, contributing segments and actions."""
    run = settings.market_analysis(
        spark, data_dir, "segment_sums", "assessment", "plannable_events"
    )
    return countries.country_summary(
        run.assessment, run.worded_actions, run.segment_sums, run.rules
    )


def spend_cut_cause(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify spend cuts as deliberate or following a cost increase, where DNU fell with spend."""
    return settings.attribution(spark, data_dir, store={"triggered"}).spend_cuts


def setting_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each object's budget and status history with validity intervals, flagging suspected log gaps."""
    return timeline.setting_history(TableFolder(spark, data_dir)["edit_history"])


def edit_confirmation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each member's delivery changed as intended after an edit and in its segment's direction."""
    run = settings.attribution(spark, data_dir, store={"triggered", "matched_edits"})
    return run.confirmations(run.days_of(run.matched_edits)).select(
        *evidence.CONFIRMATION_COLUMNS
    )


def dated_exits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the stop date of each suspected exit using only its daily spend."""
    run = settings.attribution(spark, data_dir, store={"triggered", "exits"})
    return evidence.dated_exits(
        run.exits, run.days_of(run.exits), run.periods, run.rules
    )


def graded_evidence_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return evidence per flagged segment, including market and budgets; only post-edit changes count as confirmed."""
    return settings.attribution(
        spark, data_dir, store=EVIDENCE_MATERIALIZED_STEPS
    ).graded_evidence


def matched_control_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the effect of edits on campaign cost and installs, net of the trend in matched unedited campaigns."""
    return _compute_lift(TableFolder(spark, data_dir), settings, days_early=0)


def lift_by_edit_kind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lift by edit type, such as budget increases or media blocks, with standard errors."""
    tables = TableFolder(spark, data_dir)
    return lift.lift_by_edit_kind(
        _compute_lift(tables, settings, days_early=0), tables["edit_history"]
    )


def placebo_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a placebo test just before each edit, where well-matched controls should show no lift."""
    return _compute_lift(
        TableFolder(spark, data_dir),
        settings,
        days_early=settings.rules.edit_effect_days + 1,
    )


def _compute_lift(
    tables: TableFolder, settings: Settings, days_early: int
) -> DataFrame:
    edit_log_df, facts_df, *feed_dfs = open_tables(
        tables, ["edit_history", "delivery_core", *CAMPAIGN_FEEDS]
    )
    campaign_feed_df = union_campaign_feeds(*feed_dfs, settings.periods)
    return lift.matched_control_lift(
        edit_log_df, campaign_feed_df, facts_df, settings.rules, days_early
    )

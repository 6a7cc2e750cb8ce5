"""Benchmark each segment's cost changes against the non-gaming market for its country and OS."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.operators.bridge import attach_segments
from adswing.operators.compare import (
    period_columns,
    add_delivery_rates,
    pivot_periods,
    add_pct_change,
    tag_period,
)
from adswing.operators.delivery import sum_subtotals
from adswing.operators.feeds import SEGMENT
from adswing.periods import Periods
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.rules import Rules

MARKET_KEYS = ("region", "os")
COMPARISON_COLUMNS = tuple(
    column
    for rate in ("cpi", "cpm")
    for column in (f"client_{rate}_chg_pct", f"market_{rate}_chg_pct", f"{rate}_gap_pp")
)
COMPETITION_CHECK_COLUMNS = ("cpm_above_market", "rising_media", "competition")


def market_trend(market_daily: DataFrame, periods: Periods) -> DataFrame:
    """Compute the percentage change in CPI and CPM for each non-gaming market."""
    non_gaming_daily = tag_period(
        market_daily.filter("NOT is_gaming").dropna(subset=MARKET_KEYS),
        "p_date",
        periods,
    )
    totals = pivot_periods(
        non_gaming_daily, MARKET_KEYS, ["spend", "installs", "impressions"]
    )
    changes = add_pct_change(add_delivery_rates(totals, ["cpi", "cpm"]), ["cpi", "cpm"])
    return project(
        changes,
        MARKET_KEYS,
        market_cpi_chg_pct="cpi_chg_pct",
        market_cpm_chg_pct="cpm_chg_pct",
    )


def compute_client_cpm_changes(subtotals: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute each segment's CPM change across all delivery of its campaigns, using their per-exchange subtotals."""
    measures = period_columns("spend", "impressions")
    campaign_totals = sum_subtotals(
        subtotals.filter("detail_type = 'media'"), ["campaign_name"], measures
    )
    segment_totals = sum_subtotals(
        attach_segments(campaign_totals, bridge), SEGMENT, measures
    )
    changes = add_pct_change(add_delivery_rates(segment_totals, ["cpm"]), ["cpm"])
    return project(changes, SEGMENT, client_cpm_chg_pct="cpm_chg_pct")


def market_comparison(
    flags: DataFrame, client_cpm_changes: DataFrame, market_changes: DataFrame
) -> DataFrame:
    """Add the client and market changes and the gaps between them. A gap is null if either change is null."""
    return derive(
        look_up(
            flags.join(client_cpm_changes, list(SEGMENT), "left"),
            market_changes,
            MARKET_KEYS,
            "left",
        ),
        client_cpi_chg_pct="cpi_chg_pct",
        cpi_gap_pp="cpi_chg_pct - market_cpi_chg_pct",
        cpm_gap_pp="client_cpm_chg_pct - market_cpm_chg_pct",
    )


def rising_media(flags: DataFrame, details: DataFrame, rules: Rules) -> DataFrame:
    """Add ``rising_media``: the number of a segment's major exchanges whose CPM increase meets the threshold."""
    rising_exchanges = details.filter(
        f"detail_type = 'media' AND curr_share >= {rules.major_share_pct} AND cpm_chg_pct >= {rules.move_pct}"
    )
    with_counts = flags.join(
        aggregate(rising_exchanges, SEGMENT, rising_media="count(*)"),
        list(SEGMENT),
        "left",
    )
    return with_counts.fillna(0, ["rising_media"])


def competition_gate(comparison: DataFrame, rules: Rules) -> DataFrame:
    """Add ``competition``: whether media prices indicate increased competition.

    This requires a CPM increase above the market's, or CPM increases on several major exchanges.
    A CPI increase alone is not evidence of higher media prices.
    """
    is_above_market = f"client_cpm_chg_pct >= {rules.move_pct} AND client_cpm_chg_pct > market_cpm_chg_pct"
    signals = derive(comparison, cpm_above_market=f"({is_above_market}) IS TRUE")
    return derive(
        signals,
        competition=f"cpm_above_market OR rising_media >= {rules.min_rising_media}",
    )

"""Compare the weekly cost per new user of cohort campaigns with their country baselines.

Cost is based on BI spend and falls back to delivery spend only when BI spend is entirely missing.
Installs are never a fallback for new users. Sums with no input values are null, not 0.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label, literal
from adswing.functions.metrics import ratio
from adswing.operators.compare import PERIOD_PREFIXES, add_pct_change
from adswing.operators.delivery import sum_subtotals
from adswing.operators.feeds import union_platform_feeds
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.ranking import (
    number_rows,
    number_rows_per_group,
    build_sort_order,
)
from adswing.rules import CohortTokens

_BI_SUMS = {"bi_spend": "sum(spend)", "dnu": "sum(dnu)"}
_CAMPAIGN_WEEK_KEYS = ("campaign_name", "period_tag")
_COUNTRY_WEEK_KEYS = ("region", "period_tag")


def filter_to_cohort(df: DataFrame, tokens: CohortTokens) -> DataFrame:
    """Keep rows whose ``campaign_name`` contains a cohort token (ASCII case-insensitive) and add ``cohort_group``."""
    group_conditions = {
        group: f"campaign_name RLIKE {literal('(?i)' + re.escape(token))}"
        for group, token in (("test", tokens.test), ("reuse", tokens.reuse))
    }
    return derive(
        df.filter(" OR ".join(group_conditions.values())),
        cohort_group=first_matching_label(group_conditions),
    )


def cohort_campaigns(
    android: DataFrame, ios: DataFrame, delivery_core: DataFrame, tokens: CohortTokens
) -> DataFrame:
    """Return the cohort campaigns across all dates, with flags for their presence in BI and delivery data."""
    bi_campaigns = project(
        union_platform_feeds(android, ios), ["campaign_name"], from_bi="true"
    )
    delivery_campaigns = project(
        delivery_core, [], campaign_name="campaign.title", from_bi="false"
    )
    presence_exprs = {
        "in_bi": "bool_or(from_bi)",
        "in_delivery": "bool_or(NOT from_bi)",
    }
    campaigns = aggregate(
        bi_campaigns.unionByName(delivery_campaigns),
        ["campaign_name"],
        **presence_exprs,
    )
    return filter_to_cohort(campaigns, tokens).select(
        "campaign_name", "cohort_group", *presence_exprs
    )


def aggregate_campaign_weeks(campaign_feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum BI measures per named campaign, country and week, and join the campaign's total weekly delivery spend."""
    bi_totals = aggregate(
        campaign_feed.filter("campaign_name != ''"),
        ["region", *_CAMPAIGN_WEEK_KEYS],
        **_BI_SUMS,
    )
    return bi_totals.join(
        aggregate(facts, _CAMPAIGN_WEEK_KEYS, delivery_spend="sum(spend)"),
        list(_CAMPAIGN_WEEK_KEYS),
        "left",
    )


def cohort_cpi(campaigns: DataFrame, tokens: CohortTokens) -> DataFrame:
    """Return each cohort campaign's spend, new users and CPI per country and week."""
    return _with_cpi(filter_to_cohort(campaigns, tokens))


def country_cpi(region_feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each country's weekly spend, new users and CPI across all apps and both platforms."""
    bi_totals = aggregate(region_feed, _COUNTRY_WEEK_KEYS, **_BI_SUMS)
    return _with_cpi(
        look_up(
            bi_totals,
            sum_subtotals(campaigns, _COUNTRY_WEEK_KEYS, ["delivery_spend"]),
            _COUNTRY_WEEK_KEYS,
            "left",
        )
    )


def cohort_overview(cohort: DataFrame) -> DataFrame:
    """Aggregate metrics across countries for each cohort group, plus an ``all`` rollup.

    Delivery spend has no country dimension, so it is counted once per campaign and week to avoid double counting.
    """
    sum_exprs = {"bi_spend": "sum(bi_spend)", "dnu": "sum(dnu)"}
    campaigns = aggregate(
        cohort,
        ["cohort_group", *_CAMPAIGN_WEEK_KEYS],
        **sum_exprs,
        delivery_spend="max(delivery_spend)",
    )
    weekly_totals = aggregate(
        derive(campaigns, cohort_group="explode(array(cohort_group, 'all'))"),
        ["cohort_group", "period_tag"],
        **sum_exprs,
        delivery_spend="sum(delivery_spend)",
    )
    return _pivot_weeks(_with_cpi(weekly_totals), ["cohort_group"]).drop("running")


def cohort_by_country(cohort: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the whole cohort's metrics per country, ranked by descending current spend."""
    weekly_metrics = _with_cpi(
        sum_subtotals(cohort, _COUNTRY_WEEK_KEYS, ["bi_spend", "delivery_spend", "dnu"])
    )
    comparison = _join_country_baseline(weekly_metrics, ["region"], countries)
    comparison = derive(
        comparison, dnu_share_pct=f"{ratio('curr_dnu', 'country_dnu')} * 100"
    )
    return number_rows(
        comparison, build_sort_order(largest=["curr_spend"], then=["region"])
    ).select(
        *("region", "position", "prev_spend", "curr_spend", "prev_dnu", "curr_dnu"),
        *("prev_cpi", "curr_cpi", "dnu_chg_pct", "cpi_chg_pct"),
        *("country_dnu", "dnu_share_pct", "country_cpi"),
    )


def cohort_by_campaign(cohort: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank this week's cohort campaigns per group, recommending ``scale`` where CPI is at most the country's CPI."""
    keys = ["region", "campaign_name", "cohort_group"]
    advice_conditions = {
        "scale": "curr_cpi <= country_cpi",
        "adjust": "curr_cpi > country_cpi",
    }
    active_campaigns = _join_country_baseline(cohort, keys, countries).filter("running")
    recommendations = derive(
        active_campaigns, advice=first_matching_label(advice_conditions)
    )
    sort_order = build_sort_order(
        largest=["curr_spend"], then=["region", "campaign_name"]
    )
    return number_rows_per_group(recommendations, ["cohort_group"], sort_order).select(
        *(*keys, "position", "curr_spend", "curr_dnu"),
        *("prev_cpi", "curr_cpi", "cpi_chg_pct", "country_cpi", "advice"),
    )


def _with_cpi(totals: DataFrame) -> DataFrame:
    spend_expr = "coalesce(bi_spend, delivery_spend)"
    cpi_expr = ratio(spend_expr, "dnu")
    source_expr = first_matching_label(
        {"none": f"{cpi_expr} IS NULL", "bi": "bi_spend IS NOT NULL"}, "delivery"
    )
    return derive(totals, spend=spend_expr, cpi=cpi_expr, cpi_source=source_expr)


def _pivot_weeks(weekly_metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot both weeks into one row per key and add percent changes. ``running`` marks keys with current-week data."""
    pivot_exprs = {
        f"{prefix}_{measure}": f"max(IF(period_tag = '{tag}', double({measure}), NULL))"
        for measure in ("spend", "dnu", "cpi")
        for prefix, tag in PERIOD_PREFIXES.items()
    }
    pivoted = aggregate(
        weekly_metrics, keys, **pivot_exprs, running="bool_or(period_tag = 'current')"
    )
    return add_pct_change(pivoted, ["dnu", "cpi"])


def _join_country_baseline(
    weekly_metrics: DataFrame, keys: list[str], countries: DataFrame
) -> DataFrame:
    current_week = countries.filter("period_tag = 'current'")
    baseline = project(
        current_week, ["region"], country_dnu="double(dnu)", country_cpi="cpi"
    )
    return look_up(_pivot_weeks(weekly_metrics, keys), baseline, ["region"], "left")

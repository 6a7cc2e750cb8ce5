"""Data quality checks for input rows that would be dropped, unmatched, double-counted or inconsistent in the report.

Tables are reconciled with a union and a single aggregation, which avoids an outer join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label, literal
from adswing.functions.metrics import sum_or_null, total
from adswing.operators.compare import filter_to_periods
from adswing.operators.delivery import conform_facts, get_facts_with_campaign
from adswing.operators.feeds import FEED_MEASURES, SEGMENT, get_campaign_links
from adswing.periods import Periods
from adswing.relational.copies import ROWS_PER_TASK, count_row_occurrences
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    project,
)
from adswing.sources.schemas import DATE_COLUMNS, IOS_SPEND
from adswing.sources.tables import Tables

# Column names used across the input tables for spend and for the segment join keys.
SPEND_COLUMNS = ("gross_spend_usd", IOS_SPEND, "spend")
KEY_COLUMNS = ("region", "app_id", "campaign_name", "campaign.title")


def input_quality_report(
    tables: Tables, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row of defect counts per BI feed or delivery table.

    Each task compares at most roughly ``rows_per_task`` rows.
    """
    return reduce(
        DataFrame.unionByName,
        (_count_defects(name, df, rows_per_task) for name, df in tables.items()),
    )


def reconcile_feeds(
    region_feed: DataFrame, campaign_feed: DataFrame, tolerance_pct: float = 1
) -> DataFrame:
    """Reconcile each segment's campaign totals against the region feed, which is used to flag segments."""
    feeds = {"region": region_feed, "campaign": campaign_feed}
    totals = _pivot_source_totals(feeds, [*SEGMENT, "period_tag"], FEED_MEASURES)
    status_conditions = {
        "region_only": "campaign_spend IS NULL",
        "campaign_only": "region_spend IS NULL",
    }
    for measure in FEED_MEASURES:
        abs_diff = f"abs(campaign_{measure} - region_{measure})"
        status_conditions[f"{measure}_differs"] = (
            f"{abs_diff} * 100 > abs(region_{measure}) * {tolerance_pct}"
        )
    return cast_decimals_to_double(
        derive(totals, status=first_matching_label(status_conditions, "agrees"))
    )


def reconcile_delivery(
    core: DataFrame, creative: DataFrame, publisher: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return the campaign and date pairs for which the three delivery tables disagree."""
    tables = {"core": core, "creative": creative, "publisher": publisher}
    dated_facts = {
        name: get_facts_with_campaign(facts).filter("date_utc IS NOT NULL")
        for name, facts in tables.items()
    }
    totals = _pivot_source_totals(
        dated_facts, ["campaign_name", "date_utc"], ["spend", "installs"]
    )

    def max_diff_expr(measure: str) -> str:
        columns = ", ".join(f"{name}_{measure}" for name in tables)
        return f"greatest({columns}) - least({columns})"

    problem_conditions = {
        "missing": " OR ".join(f"{name}_spend IS NULL" for name in tables),
        "spend": f"{max_diff_expr('spend')} > {tolerance}",
        "installs": f"{max_diff_expr('installs')} > 0",
    }
    return cast_decimals_to_double(
        derive(totals, problem=first_matching_label(problem_conditions)).filter(
            "problem IS NOT NULL"
        )
    )


def audit_campaign_matches(
    campaign_feed: DataFrame, delivery_core: DataFrame, periods: Periods
) -> DataFrame:
    """Report whether each campaign's delivery is attributed to zero, one or multiple segments."""
    links = aggregate(
        get_campaign_links(campaign_feed),
        ["campaign_name", *SEGMENT],
        spend="sum(spend)",
    )
    facts = filter_to_periods(conform_facts(delivery_core), "date_utc", periods)
    unioned = _union_sources(
        {"bi": links, "delivery": facts}, ["campaign_name", "spend"]
    )
    campaigns = aggregate(
        unioned,
        ["campaign_name"],
        segments="count_if(source = 'bi')",
        bi_spend=total("spend", "source = 'bi'"),
        delivery_spend=total("spend", "source = 'delivery'"),
        delivered="bool_or(source = 'delivery')",
    )
    status_conditions = {
        "delivery_only": "segments = 0",
        "bi_only": "NOT delivered",
        "shared": "segments > 1",
    }
    audited = derive(
        campaigns,
        status=first_matching_label(status_conditions, "matched"),
        overcredited_spend="delivery_spend * greatest(segments - 1, 0)",
    )
    return cast_decimals_to_double(audited.drop("delivered"))


def _count_defects(table_name: str, df: DataFrame, rows_per_task: int) -> DataFrame:
    def get_existing_columns(columns: Sequence[str]) -> list[str]:
        return [column for column in columns if column.split(".")[0] in df.columns]

    date_column = get_existing_columns(DATE_COLUMNS)[0]
    spend_column = get_existing_columns(SPEND_COLUMNS)[0]
    has_missing_key = " OR ".join(
        f"coalesce(string({key}), '') = ''" for key in get_existing_columns(KEY_COLUMNS)
    )
    return aggregate(
        count_row_occurrences(df, rows_per_task),
        [],
        table_name=literal(table_name),
        row_count=total("copies"),
        null_dates=total("copies", f"{date_column} IS NULL"),
        missing_keys=total("copies", has_missing_key),
        null_spend=total("copies", f"{spend_column} IS NULL"),
        negative_spend=total("copies", f"{spend_column} < 0"),
        repeated_rows=total("copies - 1"),
        first_date=f"min({date_column})",
        last_date=f"max({date_column})",
    )


def _union_sources(
    sources: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    tagged_dfs = (
        project(df, columns, source=literal(name)) for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _pivot_source_totals(
    sources: Mapping[str, DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each source's exact totals per key. A total is null only if the source has no rows for that key."""
    sum_exprs = {
        f"{name}_{measure}": sum_or_null(
            f"coalesce({measure}, 0)", f"source = {literal(name)}"
        )
        for measure in measures
        for name in sources
    }
    return aggregate(_union_sources(sources, [*keys, *measures]), keys, **sum_exprs)

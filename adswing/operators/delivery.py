"""Conform the ad platform's delivery facts and break them down by four drill-down dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from adswing.functions.dates import week_start
from adswing.functions.expressions import NULL_STRING, literal
from adswing.functions.metrics import to_decimal, total
from adswing.operators.compare import period_columns, pivot_periods, tag_period
from adswing.periods import Periods
from adswing.relational.frames import aggregate, cast_decimals_to_double, derive
from adswing.relational.sieve import bloom_prefilter
from adswing.sources.tables import Tables

MEMBER_KEYS = ("dim_name", "dim_sub", "dim_extra")
CAMPAIGN_MEMBER_KEYS = ("campaign_name", "detail_type", *MEMBER_KEYS)
# The edit log and recommendations identify a dimension member by name only.
CAMPAIGN_OBJECT_KEYS = ("campaign_name", "detail_type", "dim_name")
BUNDLE_WEEK_KEYS = ("week_start", "campaign_name", "bundle")
DELIVERY_MEASURES = ("spend", "installs", "impressions", "clicks")
PERIOD_SUM_COLUMNS = tuple(period_columns(*DELIVERY_MEASURES))

UNKNOWN = literal("(unknown)")
NO_EVENT = literal("n/a")

# Expressions for the grouping columns, with fallbacks for null values.
LABEL_EXPRS = {
    "event": f"coalesce(campaign.payout_event, campaign.kpi_actions, {NO_EVENT})",
    "exchange": "exchange",
    "creative_name": f"coalesce(creative.group_title, creative.title, creative.id, {UNKNOWN})",
    "creative_format": f"coalesce(creative.format, {UNKNOWN})",
    "placement": f"coalesce(creative.inventory_format, {UNKNOWN})",
    "bundle": f"coalesce(publisher.app_market_bundle, {UNKNOWN})",
}


class Dimension(NamedTuple):
    """A drill-down dimension: its source fact table and the label columns or constants that identify a member."""

    table: str
    member: tuple[str, str, str]


DIMENSIONS = {
    "campaign": Dimension("delivery_core", ("campaign_name", "event", NULL_STRING)),
    "media": Dimension("delivery_core", ("exchange", "'exchange'", NULL_STRING)),
    "creative": Dimension(
        "delivery_creative", ("creative_name", "creative_format", "placement")
    ),
    "bundle": Dimension("delivery_publisher", ("bundle", "'bundle'", NULL_STRING)),
}
DETAIL_TYPES = tuple(DIMENSIONS)
CORE_DETAIL_TYPES = tuple(
    detail_type
    for detail_type in DETAIL_TYPES
    if DIMENSIONS[detail_type].table == "delivery_core"
)


def conform_facts(facts: DataFrame, *labels: str) -> DataFrame:
    """Add ``campaign_name`` and ``spend`` to match the BI feed schema, plus the requested label columns."""
    label_exprs = {label: LABEL_EXPRS[label] for label in labels}
    return derive(
        facts,
        campaign_name="campaign.title",
        spend=to_decimal("gross_spend_usd"),
        **label_exprs,
    )


def get_facts_with_campaign(facts: DataFrame, *labels: str) -> DataFrame:
    """Return conformed facts with a non-null ``campaign_name``, their only join key to segments."""
    return conform_facts(facts, *labels).filter("campaign_name IS NOT NULL")


def scan_delivery_facts(facts: DataFrame, periods: Periods, *labels: str) -> DataFrame:
    """Return facts in either period that have a campaign name, with ``period_tag`` added."""
    return tag_period(get_facts_with_campaign(facts, *labels), "date_utc", periods)


def project_dimension(
    df: DataFrame, detail_types: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each labelled row into one row per detail type, with its member keys and ``value_columns``."""
    members = [
        (literal(detail_type), *DIMENSIONS[detail_type].member)
        for detail_type in detail_types
    ]
    aliases = ("detail_type", *MEMBER_KEYS)
    if len(members) == 1:
        member_exprs = [
            f"{expr} AS {alias}" for expr, alias in zip(members[0], aliases)
        ]
    else:
        stack_args = ", ".join(
            expr for member_exprs in members for expr in member_exprs
        )
        member_exprs = [
            f"stack({len(members)}, {stack_args}) AS ({', '.join(aliases)})"
        ]
    return df.selectExpr("campaign_name", *member_exprs, *value_columns)


def build_member_facts(
    tables: Tables, periods: Periods, detail_types: Sequence[str] = DETAIL_TYPES
) -> DataFrame:
    """Union the unaggregated facts for the given detail types into one long-format DataFrame."""
    value_columns = ("date_utc", "period_tag", *DELIVERY_MEASURES)
    dfs = (
        project_dimension(
            scan_delivery_facts(
                tables[table], periods, *_get_required_labels(table_detail_types)
            ),
            table_detail_types,
            value_columns,
        )
        for table, table_detail_types in group_detail_types_by_table(
            detail_types
        ).items()
    )
    return reduce(DataFrame.unionByName, dfs)


def compute_member_subtotals(
    tables: Tables,
    periods: Periods,
    detail_types: Sequence[str] = DETAIL_TYPES,
    prune: Callable[[DataFrame], DataFrame] = lambda facts: facts,
) -> DataFrame:
    """Compute exact sums for both periods by campaign and member, scanning each fact table once.

    This runs before any join, so a skewed campaign's daily rows are aggregated map-side and its members
    are distributed across the cluster. Detail types that share a table are aggregated together at their
    common grain, so a member may have several rows. ``prune`` can filter facts during the scan.
    """
    dfs = []
    for table, table_detail_types in group_detail_types_by_table(detail_types).items():
        labels = _get_required_labels(table_detail_types)
        facts = prune(scan_delivery_facts(tables[table], periods, *labels))
        subtotals = pivot_periods(facts, ["campaign_name", *labels], DELIVERY_MEASURES)
        dfs.append(project_dimension(subtotals, table_detail_types, PERIOD_SUM_COLUMNS))
    return reduce(DataFrame.unionByName, dfs)


def get_facts_for_dates(tables: Tables, date_predicate: str) -> DataFrame:
    """Return unaggregated spend and installs for all detail types on dates matching ``date_predicate``."""
    value_columns = ("date_utc", "spend", "installs")
    dfs = (
        project_dimension(
            get_facts_with_campaign(
                tables[table], *_get_required_labels(table_detail_types)
            ).filter(date_predicate),
            table_detail_types,
            value_columns,
        )
        for table, table_detail_types in group_detail_types_by_table(
            DETAIL_TYPES
        ).items()
    )
    return reduce(DataFrame.unionByName, dfs)


def aggregate_daily_members(
    tables: Tables,
    target_objects: DataFrame,
    date_predicate: str = "date_utc IS NOT NULL",
) -> DataFrame:
    """Compute exact spend and installs by campaign, member and day for ``target_objects``.

    Daily aggregation does little to reduce the row count, so facts are Bloom-filtered on ``CAMPAIGN_OBJECT_KEYS``
    before the shuffle. The result may include a few false positives.
    """
    facts = bloom_prefilter(
        get_facts_for_dates(tables, date_predicate),
        target_objects,
        CAMPAIGN_OBJECT_KEYS,
    )
    return aggregate(
        facts,
        [*CAMPAIGN_MEMBER_KEYS, "date_utc"],
        spend=total("spend"),
        installs=total("installs"),
    )


def sum_subtotals(
    subtotals: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = PERIOD_SUM_COLUMNS,
) -> DataFrame:
    """Roll up subtotals into exact totals, with one row per key."""
    return aggregate(
        subtotals, keys, **{column: f"sum({column})" for column in columns}
    )


def compute_campaign_member_totals(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals to exactly one row per campaign and member."""
    return sum_subtotals(subtotals, CAMPAIGN_MEMBER_KEYS)


def compute_weekly_bundle_totals(delivery_publisher: DataFrame) -> DataFrame:
    """Sum measures per Sunday-to-Saturday week, campaign and publisher app. Also supports streaming DataFrames."""
    dated_facts = get_facts_with_campaign(delivery_publisher, "bundle").filter(
        "date_utc IS NOT NULL"
    )
    facts = derive(dated_facts, week_start=week_start("date_utc"))
    sum_exprs = {measure: total(measure) for measure in DELIVERY_MEASURES}
    return cast_decimals_to_double(
        aggregate(facts, BUNDLE_WEEK_KEYS, fact_rows="count(*)", **sum_exprs)
    )


def group_detail_types_by_table(detail_types: Sequence[str]) -> dict[str, list[str]]:
    """Group the given detail types by their source fact table."""
    if not detail_types or not set(detail_types) <= set(DETAIL_TYPES):
        raise ValueError(
            f"kinds must be some of {DETAIL_TYPES}, not {tuple(detail_types)}"
        )
    types_by_table: dict[str, list[str]] = {}
    for detail_type in dict.fromkeys(detail_types):
        types_by_table.setdefault(DIMENSIONS[detail_type].table, []).append(detail_type)
    return types_by_table


def _get_required_labels(detail_types: Sequence[str]) -> list[str]:
    return [
        expr
        for detail_type in detail_types
        for expr in DIMENSIONS[detail_type].member
        if expr in LABEL_EXPRS
    ]

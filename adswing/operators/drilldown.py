"""Break down flagged segments by campaign, event, exchange, creative and publisher app."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.metrics import ratio
from adswing.operators.compare import (
    RATES,
    PERIOD_PREFIXES,
    period_columns,
    add_delivery_rates,
    round_for_report,
    add_pct_change,
    share_shift,
    add_spend_share,
    comparison_columns,
)
from adswing.operators.delivery import NO_EVENT, PERIOD_SUM_COLUMNS
from adswing.operators.feeds import SEGMENT
from adswing.operators.members import SEGMENT_MEMBER
from adswing.relational.frames import aggregate, cast_decimals_to_double, derive

SHARE_COLUMNS = (*period_columns("share"), "share_chg_pp")
MEMBER_METRIC_COLUMNS = (
    "rank",
    *PERIOD_SUM_COLUMNS,
    *SHARE_COLUMNS,
    *comparison_columns(*RATES),
)
# The optimisation event of a campaign row.
EVENT_NAME_EXPR = f"IF(dim_sub NOT IN ('', 'NULL'), dim_sub, {NO_EVENT})"


def member_comparison(ranked_members: DataFrame) -> DataFrame:
    """Compute unrounded rates, spend shares and period-over-period changes for ranked members."""
    with_rate_changes = add_pct_change(
        add_delivery_rates(cast_decimals_to_double(ranked_members)), RATES
    )
    return share_shift(add_spend_share(with_rate_changes)).select(
        *SEGMENT_MEMBER, *MEMBER_METRIC_COLUMNS
    )


def all_details(top_members: DataFrame) -> DataFrame:
    """Build the published drill-down: the top members of each detail type, with rounded metrics.

    The output has a bounded row count per segment, so downstream per-segment operations are safe.
    """
    return round_for_report(member_comparison(top_members))


def roll_up_by_event(details: DataFrame) -> DataFrame:
    """Aggregate each segment's published campaigns by optimisation event.

    Here a rate or share without a denominator defaults to 0, so an event that lost all its installs
    shows a CPI change of -100%.
    """
    campaigns = derive(
        details.filter("detail_type = 'campaign'").repartition(*SEGMENT),
        event_name=EVENT_NAME_EXPR,
    )
    events = aggregate(
        campaigns,
        [*SEGMENT, "event_name"],
        rank="min(rank)",
        **{
            column: f"sum(CAST({column} AS DECIMAL(28, 2)))"
            for column in period_columns("spend")
        },
        **{
            column: f"sum({column})"
            for column in period_columns("installs", "impressions")
        },
    )
    segment_window = f"OVER (PARTITION BY {', '.join(SEGMENT)})"
    share_exprs = {
        f"{prefix}_share": ratio(
            f"{prefix}_spend", f"sum({prefix}_spend) {segment_window}"
        )
        + " * 100"
        for prefix in PERIOD_PREFIXES
    }
    events = add_delivery_rates(cast_decimals_to_double(derive(events, **share_exprs)))
    events = events.fillna(0.0, period_columns("share", *RATES))
    return add_pct_change(
        derive(events, share_chg_pp="curr_share - prev_share"), RATES
    ).select(
        *SEGMENT,
        "event_name",
        "rank",
        *period_columns("spend", "installs", "impressions"),
        *SHARE_COLUMNS,
        *comparison_columns(*RATES),
    )


def with_segment_context(members: DataFrame, flags: DataFrame) -> DataFrame:
    """Join each member to its segment's mode and BI metrics, prefixing the metrics with ``seg_``."""
    return members.join(_select_segment_context(flags), list(SEGMENT))


def join_segment_details(flags: DataFrame, details: DataFrame) -> DataFrame:
    """Left join flags to their drill-down rows. A flag without delivery details gets one row with null details."""
    joined = _select_segment_context(flags).join(details, list(SEGMENT), "left")
    return derive(joined, has_details="detail_type IS NOT NULL")


def _select_segment_context(flags: DataFrame) -> DataFrame:
    aliased_metrics = ["prev_cpi AS seg_prev_cpi", "cpi_chg_pct AS seg_cpi_chg_pct"]
    return flags.selectExpr(*SEGMENT, "mode", "trigger_metric", *aliased_metrics)

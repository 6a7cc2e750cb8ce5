"""Analyses beyond the published drill-down: format trends, creative fatigue, high-cost apps and traffic mix."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from adswing.functions.dates import between
from adswing.functions.expressions import first_matching_label
from adswing.functions.metrics import per_thousand, ratio, total
from adswing.operators.bridge import MeasuredBridge
from adswing.operators.compare import (
    period_columns,
    add_delivery_rates,
    pivot_periods,
    add_pct_change,
    share_shift,
    add_spend_share,
    comparison_columns,
)
from adswing.operators.delivery import (
    UNKNOWN,
    sum_subtotals,
    scan_delivery_facts,
    get_facts_with_campaign,
)
from adswing.operators.drilldown import SHARE_COLUMNS
from adswing.operators.feeds import SEGMENT
from adswing.operators.members import BREAKDOWN, SPEND_TOTALS, Members
from adswing.periods import Periods
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.rules import Rules
from adswing.session import materialize


def compute_creative_format_trend(
    delivery_creative: DataFrame, bridge: MeasuredBridge, periods: Periods
) -> DataFrame:
    """Compare CPI, IPM and spend share per segment and creative format, with no spend threshold or row limit."""
    measures = ["spend", "installs", "impressions"]
    rates = ["cpi", "ipm"]
    facts = bridge.prune(
        scan_delivery_facts(delivery_creative, periods, "creative_format")
    )
    campaigns = pivot_periods(facts, ["campaign_name", "creative_format"], measures)
    formats = sum_subtotals(
        bridge.credit(campaigns),
        [*SEGMENT, "creative_format"],
        period_columns(*measures),
    )

    segment_window = f"OVER (PARTITION BY {', '.join(SEGMENT)})"
    totals = {
        name: f"sum({spend}) {segment_window}" for name, spend in SPEND_TOTALS.items()
    }
    compared = add_pct_change(
        add_delivery_rates(cast_decimals_to_double(derive(formats, **totals)), rates),
        rates,
    )
    return share_shift(add_spend_share(compared)).select(
        *SEGMENT,
        "creative_format",
        *period_columns("spend"),
        *SHARE_COLUMNS,
        *comparison_columns(*rates),
    )


def detect_creative_fatigue(
    delivery_creative: DataFrame, last_day: date, rules: Rules
) -> DataFrame:
    """Return fatigued creative groups that should be removed.

    A group is fatigued if its IPM declined week over week across the three weeks ending on ``last_day``
    and, in the last week, it met the spend threshold with a CPI that is null or above its campaign's.
    """
    first_day = last_day - timedelta(20)
    week_filters = {
        name: between(
            "date_utc", first_day + timedelta(7 * n), first_day + timedelta(7 * n + 6)
        )
        for n, name in enumerate(("first", "middle", "last"))
    }
    facts = get_facts_with_campaign(delivery_creative, "creative_name").filter(
        between("date_utc", first_day, last_day)
    )

    def ipm_expr(week_filter: str) -> str:
        impressions = total("impressions", week_filter)
        return f"IF({impressions} > 0, {per_thousand(total('installs', week_filter), impressions)}, NULL)"

    totals = aggregate(
        facts,
        ["campaign_name", "creative_name"],
        **{
            f"{name}_ipm": ipm_expr(week_filter)
            for name, week_filter in week_filters.items()
        },
        curr_spend=total("spend", week_filters["last"]),
        installs=total("installs", week_filters["last"]),
    )
    groups = materialize(derive(totals, curr_cpi=ratio("curr_spend", "installs")))
    declining_groups = groups.drop("installs").filter(
        f"first_ipm > middle_ipm AND middle_ipm > last_ipm AND curr_spend >= {rules.min_member_spend}"
    )
    campaigns = aggregate(
        groups,
        ["campaign_name"],
        campaign_cpi=ratio("sum(curr_spend)", "sum(installs)"),
    )
    joined = look_up(declining_groups, campaigns, ["campaign_name"])
    return cast_decimals_to_double(
        joined.filter("curr_cpi IS NULL OR curr_cpi > campaign_cpi")
    )


def build_bundle_blocklist(
    members: DataFrame, flags: DataFrame, rules: Rules
) -> DataFrame:
    """List each segment's known publisher apps that meet the spend threshold with no installs or a high CPI."""
    bundles = members.withColumnRenamed("dim_name", "bundle").filter(
        f"detail_type = 'bundle' AND bundle NOT IN ({UNKNOWN}, '')"
        f" AND curr_spend >= {rules.min_member_spend}"
    )
    with_cpi = look_up(
        add_delivery_rates(cast_decimals_to_double(bundles), ["cpi"]),
        project(flags, SEGMENT, seg_curr_cpi="curr_cpi"),
        SEGMENT,
    )
    reasons = {
        "no_installs": "curr_installs = 0",
        "high_cpi": f"curr_cpi >= seg_curr_cpi * {rules.expensive_factor}",
    }
    value_columns = (
        "reason",
        "curr_spend",
        "curr_installs",
        "curr_cpi",
        "seg_curr_cpi",
    )
    blocklist = derive(with_cpi, reason=first_matching_label(reasons)).filter(
        "reason IS NOT NULL"
    )
    order = build_sort_order(largest=["curr_spend"], then=["bundle"])
    ranked = number_rows_per_group(
        blocklist.select(*SEGMENT, "bundle", *value_columns), SEGMENT, order
    )
    return ranked.select(*SEGMENT, "bundle", "position", *value_columns)


def constant_mix_cpi(members: Members) -> DataFrame:
    """Compute CPI using the previous period's install mix and each member's current CPI.

    The change from ``prev_cpi`` to this value is the rate effect; the remaining change to
    ``curr_cpi`` is the mix effect.
    """
    is_continuing = "prev_installs > 0 AND curr_installs > 0"
    prev_cpi = ratio("prev_spend", "prev_installs")
    curr_cpi = ratio("curr_spend", "curr_installs")
    cpi_changed = f"{is_continuing} AND {curr_cpi} != {prev_cpi}"
    # Use the original spend where CPI is unchanged, so its rate effect is exactly zero.
    measure_exprs = {
        "continuing": f"bigint({is_continuing})",
        "kept_spend": f"IF({cpi_changed}, 0, prev_spend)",
        "repriced_spend": f"CAST(IF({cpi_changed}, prev_installs * {curr_cpi}, 0) AS DECIMAL(38, 18))",
        **{column: column for column in period_columns("spend", "installs")},
    }
    return project(
        members.sums(measure_exprs),
        [*BREAKDOWN, "members", "continuing"],
        prev_cpi=prev_cpi,
        constant_mix_cpi=ratio("double(kept_spend) + repriced_spend", "prev_installs"),
        curr_cpi=curr_cpi,
    )

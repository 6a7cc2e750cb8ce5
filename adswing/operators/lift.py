"""Estimate the lift from campaign edits using difference-in-differences with matched controls.

An edited campaign's after/before ratio is divided by that of its controls: the unedited campaigns in the same country
and OS with the closest pre-edit spend. This cancels out any common trend.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from adswing.functions.dates import between, utc_date
from adswing.functions.metrics import pct_change, ratio, sum_or_null
from adswing.operators.delivery import sum_subtotals, get_facts_with_campaign
from adswing.operators.edits import intent_expr
from adswing.operators.feeds import filter_active_campaigns
from adswing.operators.market import MARKET_KEYS
from adswing.relational.broadcasts import hint_shuffle_join
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.nearest import find_nearest_neighbours
from adswing.rules import Rules
from adswing.session import materialize

_CAMPAIGN_DAY_KEYS = ("campaign_name", "edit_date")
_MARKET_DAY_KEYS = (*MARKET_KEYS, "edit_date")
_MEASURES = ("spend", "installs")
_WINDOW_SUM_COLUMNS = tuple(
    f"{period}_{measure}" for measure in _MEASURES for period in ("before", "after")
)
_IS_MEASURABLE = " AND ".join(f"{column} > 0" for column in _WINDOW_SUM_COLUMNS)


def matched_control_lift(
    edit_history: DataFrame,
    campaign_feed: DataFrame,
    delivery_core: DataFrame,
    rules: Rules,
    placebo_days: int = 0,
) -> DataFrame:
    """Compute CPI and install changes relative to matched ``controls`` for each edited campaign, day and market.

    Both treated and control campaigns need positive spend and installs before and after the edit. ``placebo_days``
    shifts every edit that many days earlier for a placebo test, which should show no lift. If it does show lift, the
    campaign was already diverging from its controls before the edit.
    """
    window_days = rules.edit_effect_days
    valid_edits = edit_history.dropna(subset=["edited_at", "campaign_name"])
    edit_date_expr = f"date_sub({utc_date('edited_at')}, {placebo_days}) AS edit_date"
    edits = materialize(
        valid_edits.selectExpr("campaign_name", edit_date_expr, *MARKET_KEYS).distinct()
    )
    date_range = aggregate(
        edits,
        [],
        first=f"date_sub(min(edit_date), {window_days})",
        last=f"date_add(max(edit_date), {window_days})",
    )
    windows = materialize(
        compute_campaign_windows(delivery_core, *date_range.first(), window_days)
    )

    treated = materialize(
        look_up(edits, hint_shuffle_join(windows), _CAMPAIGN_DAY_KEYS, "left")
    )
    eligible_treated = treated.filter(_IS_MEASURABLE).dropna(subset=MARKET_KEYS)
    markets = (
        filter_active_campaigns(campaign_feed)
        .select("campaign_name", *MARKET_KEYS)
        .distinct()
    )
    candidates = _get_control_windows(
        windows.filter(_IS_MEASURABLE), markets, edits, window_days, placebo_days
    )
    candidates = look_up(
        candidates,
        hint_shuffle_join(edits.select(*_MARKET_DAY_KEYS).distinct()),
        _MARKET_DAY_KEYS,
        "left_semi",
    )

    match_keys = [*_MARKET_DAY_KEYS, "before_spend"]
    matches = find_nearest_neighbours(
        eligible_treated,
        candidates,
        _MARKET_DAY_KEYS,
        match_keys[-1],
        "campaign_name",
        rules.matched_controls,
    )
    sum_exprs = {
        f"control_{column}": f"sum(neighbour.{column})"
        for column in _WINDOW_SUM_COLUMNS
    }
    control_totals = derive(
        aggregate(matches, match_keys, controls="count(*)", **sum_exprs),
        measurable="true",
    )
    comparison = look_up(
        derive(treated, measurable=_IS_MEASURABLE),
        hint_shuffle_join(control_totals),
        [*match_keys, "measurable"],
        "left",
    )
    return _compute_net_changes(comparison)


def lift_by_edit_kind(lifts: DataFrame, edit_history: DataFrame) -> DataFrame:
    """Compute the geometric mean of the net changes, and its standard error, for each edit type.

    Only days on which a campaign had a single edit type in the market are included. ``measured`` counts those with controls.
    """
    join_keys = [*_CAMPAIGN_DAY_KEYS, *MARKET_KEYS]
    edits = derive(
        edit_history,
        edit_date=utc_date("edited_at"),
        kind=f"(object_type, field, {intent_expr()} AS intent)",
    )
    edit_types = aggregate(
        edits, join_keys, kind="min(kind)", single="min(kind) <=> max(kind)"
    ).filter("single")
    agg_exprs = {"edit_days": "count(*)", "measured": "count_if(controls > 0)"}
    for metric in ("cpi", "installs"):
        log_ratio = f"ln({metric}_ratio / control_{metric}_ratio)"
        agg_exprs[f"net_{metric}_pct"] = f"100 * (exp(avg({log_ratio})) - 1)"
        std_error = ratio(f"stddev({log_ratio})", f"sqrt(count({log_ratio}))")
        agg_exprs[f"{metric}_error_pp"] = f"100 * exp(avg({log_ratio})) * {std_error}"
    return aggregate(
        look_up(lifts, hint_shuffle_join(edit_types), join_keys), ["kind"], **agg_exprs
    ).select("kind.*", *agg_exprs)


def compute_campaign_windows(
    delivery_core: DataFrame,
    start_date: date | None,
    end_date: date | None,
    window_days: int,
) -> DataFrame:
    """Compute exact campaign sums over the ``window_days`` before and after each ``edit_date`` with recent delivery.

    Facts are pre-aggregated to one row per campaign and day, so the cost of the rolling sums is independent of campaign size.
    """
    facts = get_facts_with_campaign(delivery_core).filter(
        between("date_utc", start_date, end_date)
    )
    daily_totals = sum_subtotals(facts, ["campaign_name", "date_utc"], _MEASURES)
    day_before_next = "date_sub(lead(date_utc) OVER (PARTITION BY campaign_name ORDER BY date_utc), 1)"
    date_ranges = derive(
        daily_totals,
        until=f"least({day_before_next}, date_add(date_utc, {window_days}))",
    )
    window_frames = {
        "before": f"{window_days} PRECEDING AND 1 PRECEDING",
        "after": f"1 FOLLOWING AND {window_days} FOLLOWING",
    }
    sum_exprs = {
        f"{period}_{measure}": f"ifnull({sum_or_null(measure, 'edit_date = date_utc')} "
        f"OVER (PARTITION BY campaign_name ORDER BY unix_date(edit_date) RANGE BETWEEN {frame}), 0)"
        for measure in _MEASURES
        for period, frame in window_frames.items()
    }
    return project(
        derive(date_ranges, edit_date="explode(sequence(date_utc, until))"),
        _CAMPAIGN_DAY_KEYS,
        **sum_exprs,
    )


def _get_control_windows(
    windows: DataFrame,
    markets: DataFrame,
    edits: DataFrame,
    window_days: int,
    placebo_days: int,
) -> DataFrame:
    """Return windows with no actual or placebo edit within ``window_days``, with one row per market of the campaign.

    Each campaign's edit dates are collected into an array, whose size is bounded by the number of days in the edit log.
    """
    edit_dates = aggregate(
        edits, ["campaign_name"], edit_dates="collect_set(edit_date)"
    )
    campaigns = look_up(
        markets, hint_shuffle_join(edit_dates), ["campaign_name"], "left"
    )
    is_near_edit = " OR ".join(
        f"abs(datediff(edit_date, day) - {offset}) <= {window_days}"
        for offset in sorted({0, placebo_days})
    )
    market_windows = look_up(windows, hint_shuffle_join(campaigns), ["campaign_name"])
    return market_windows.filter(
        f"exists(edit_dates, day -> {is_near_edit}) IS NOT TRUE"
    ).drop("edit_dates")


def _compute_net_changes(comparison: DataFrame) -> DataFrame:
    def growth_ratio_expr(metric: str, prefix: str) -> str:
        def metric_expr(period: str) -> str:
            spend, installs = (f"{prefix}{period}_{measure}" for measure in _MEASURES)
            return ratio(spend, installs) if metric == "cpi" else installs

        return ratio(metric_expr("after"), metric_expr("before"))

    columns = {"controls": "ifnull(controls, 0)"}
    for metric in ("cpi", "installs"):
        treated_ratio = growth_ratio_expr(metric, "")
        control_ratio = growth_ratio_expr(metric, "control_")
        columns |= {
            f"{metric}_ratio": treated_ratio,
            f"control_{metric}_ratio": control_ratio,
        }
        columns[f"net_{metric}_pct"] = pct_change(control_ratio, treated_ratio)
    return project(comparison, [*_CAMPAIGN_DAY_KEYS, *MARKET_KEYS], **columns)

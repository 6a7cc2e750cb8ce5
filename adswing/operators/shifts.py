"""Detect sustained shifts in each campaign's daily spend: starts, budget increases and decreases, and pauses.

Comparing two period totals only shows that a campaign was scaled and hides reverted changes. This module segments daily
spend into levels independently of the edit log, then uses the log to classify each shift as logged or unlogged.
"""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from adswing.functions.dates import between, between_utc, days_around, utc_date
from adswing.functions.expressions import (
    first_matching_label,
    literal,
    named_struct,
    map_labels,
)
from adswing.functions.metrics import ratio, total
from adswing.operators.delivery import get_facts_with_campaign
from adswing.operators.edits import intent_expr
from adswing.periods import Periods
from adswing.relational.frames import (
    aggregate,
    derive,
    look_up,
    project,
    get_shuffle_partitions,
)
from adswing.relational.levels import detect_change_points
from adswing.rules import Rules
from adswing.session import materialize

_DIRECTIONS = {
    "stopped": "down",
    "started": "up",
    "scaled_down": "down",
    "scaled_up": "up",
}
_EDIT_TYPE_KEYS = ("object_type", "field", "intent")
_SHIFT_KEYS = ("campaign_name", "shift_date", "intent")

# Compare log spend in thousandths, so a 1% change is about 10 units regardless of campaign size.
_LOG_SCALE = 1000
# Spend on the day of an edit falls between two levels and must not be detected as a separate level.
_MIN_LEVEL_DAYS = 2


def aggregate_daily_campaign_spend(
    delivery_core: DataFrame, periods: Periods
) -> DataFrame:
    """Sum exact spend per campaign and day, from the start of the previous period to the end of the current one."""
    facts = get_facts_with_campaign(delivery_core).filter(
        between("date_utc", periods.prev_start, periods.curr_end)
    )
    return aggregate(facts, ["campaign_name", "date_utc"], spend=total("spend"))


def detect_spend_levels(
    daily_spend: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Segment each campaign's spend into stable levels, each with ``level_start``, ``days`` and exact ``spend``.

    Levels cover both periods for any campaign with a positive-spend day; missing days and net refunds count as 0.
    Weekday seasonality shared by all campaigns is removed, and a three-day rolling median smooths one-day gaps and
    spikes. The change point penalty scales with the campaign's noise: the median absolute difference in log spend
    between consecutive days with spend. Each series is small, since a campaign has at most one row per day.
    """
    spend_by_day = "map_from_entries(collect_list((date_utc, spend)))"
    first_day = literal(periods.prev_start)
    last_day = literal(periods.curr_end)
    # Change point detection is expensive relative to the data size, so partitions must not be coalesced.
    active_days = daily_spend.filter("spend > 0").repartition(
        get_shuffle_partitions(daily_spend), "campaign_name"
    )
    series = aggregate(active_days, ["campaign_name"], by_day=spend_by_day)
    series = derive(
        series,
        spends=f"transform(sequence({first_day}, {last_day}), day -> nvl(by_day[day], 0))",
    )
    series = derive(
        series,
        logs=f"transform(spends, spend -> floor({_LOG_SCALE} * ln(1 + double(spend))))",
    )
    series = _remove_weekday_seasonality(materialize(series.drop("by_day")))

    abs_diffs = "transform(logs, (x, day) -> IF(x > 0 AND get(logs, day + 1) > 0, abs(x - logs[day + 1]), NULL))"
    sorted_window = (
        "sort_array(slice(logs, greatest(least(day, size(logs) - 2), 1), 3))"
    )
    rolling_median = f"transform(logs, (x, day) -> nvl(get({sorted_window}, 1), x))"
    series = derive(
        series, steps=f"sort_array(array_compact({abs_diffs}))", smooth=rolling_median
    )
    noise_floor = round(rules.least_noise_pct * _LOG_SCALE / 100)
    series = derive(
        series, noise=f"greatest(get(steps, int(size(steps) DIV 2)), {noise_floor})"
    )
    series = detect_change_points(
        series, "smooth", f"{rules.level_penalty} * noise * noise", _MIN_LEVEL_DAYS
    )

    level_struct = named_struct(
        first="first", days="nvl(get(starts, number + 1), size(spends)) - first"
    )
    return project(
        series.selectExpr(
            "*", f"inline(transform(starts, (first, number) -> {level_struct}))"
        ),
        ["campaign_name"],
        level_start=f"date_add({first_day}, first)",
        days="days",
        spend="aggregate(slice(spends, first + 1, days), CAST(0 AS DECIMAL(38, 6)), (sum, spend) -> sum + spend)",
    )


def detect_level_changes(levels: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``shift_date`` on which a campaign ``stopped``, ``started``, ``scaled_down`` or ``scaled_up``.

    At least one of the two adjacent levels must reach ``rules.min_member_spend``, and their daily means must differ
    enough to meet the ``rules.trickle_fraction`` or ``rules.move_pct`` threshold.
    """
    window = "OVER (PARTITION BY campaign_name ORDER BY level_start)"
    level_pairs = derive(
        levels, earlier_spend=f"lag(spend) {window}", earlier_days=f"lag(days) {window}"
    )
    # Cross-multiply instead of dividing to keep comparisons of means exact.
    before = "earlier_spend * days"
    after = "spend * earlier_days"
    stop_ratio = Fraction(str(rules.trickle_fraction))
    min_change = Fraction(str(rules.move_pct)) / 100
    change_conditions = {
        "stopped": f"{after} * {stop_ratio.denominator} <= {before} * {stop_ratio.numerator}",
        "started": f"{before} * {stop_ratio.denominator} <= {after} * {stop_ratio.numerator}",
        "scaled_down": f"({before} - {after}) * {min_change.denominator} >= {before} * {min_change.numerator}",
        "scaled_up": f"({after} - {before}) * {min_change.denominator} >= {before} * {min_change.numerator}",
    }
    return project(
        level_pairs.filter(
            f"greatest(spend, earlier_spend) >= {rules.min_member_spend}"
        ),
        ["campaign_name"],
        shift_date="level_start",
        change=first_matching_label(change_conditions),
        before_daily=ratio("earlier_spend", "earlier_days"),
        after_daily=ratio("spend", "days"),
        lasted_days="days",
    ).filter("change IS NOT NULL")


def get_logged_changes(
    edit_history: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Return up/down edits to campaigns and ad groups in or near the periods, one per campaign, date and edit type."""
    margin = timedelta(rules.stop_match_days)
    edits = edit_history.filter(
        between_utc("edited_at", periods.prev_start - margin, periods.curr_end + margin)
    )
    edits = derive(edits, edit_date=utc_date("edited_at"), intent=intent_expr())
    relevant_edits = edits.filter("object_type IN ('campaign', 'ad_group')").dropna(
        subset=["campaign_name", "intent"]
    )
    return aggregate(
        relevant_edits,
        ["campaign_name", "edit_date", *_EDIT_TYPE_KEYS],
        edit_id="min(edit_id)",
    )


def spend_shifts(
    changes: DataFrame, logged_edits: DataFrame, rules: Rules
) -> DataFrame:
    """Add the ``edit_id`` of the nearest same-direction edit to each change (lowest ID on ties, null if unlogged)."""
    nearest_edit_id = "min_by(edit_id, (abs(datediff(shift_date, edit_date)), edit_id))"
    nearest_edits = aggregate(
        _explode_match_dates(logged_edits, rules), _SHIFT_KEYS, edit_id=nearest_edit_id
    )
    return look_up(_with_intent(changes), nearest_edits, _SHIFT_KEYS, "left").drop(
        "intent"
    )


def compute_shift_date_agreement(
    changes: DataFrame, logged_edits: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Count ``logged`` edits per edit type, and those with a same-direction change ``near`` or ``on_the_day``.

    An edit may not take effect until the next day, which also counts as a same-day match. Edits too close to the start
    or end of the date range to evaluate are excluded. Edits with no effect or on low-spend campaigns are counted but
    cannot be detected.
    """
    margin = timedelta(_MIN_LEVEL_DAYS)
    eligible_edits = logged_edits.filter(
        between("edit_date", periods.prev_start + margin, periods.curr_end - margin)
    )
    joined = look_up(
        _explode_match_dates(eligible_edits, rules),
        _with_intent(changes),
        _SHIFT_KEYS,
        "left",
    )
    same_day = "change IS NOT NULL AND datediff(shift_date, edit_date) IN (0, 1)"
    edits = aggregate(
        joined,
        [*_EDIT_TYPE_KEYS, "edit_id"],
        found="count(change) > 0",
        at_once=f"bool_or({same_day})",
    )
    return aggregate(
        edits,
        _EDIT_TYPE_KEYS,
        logged="count(*)",
        near="count_if(found)",
        on_the_day="count_if(at_once)",
    )


def _remove_weekday_seasonality(series: DataFrame) -> DataFrame:
    """Subtract each weekday's median residual from positive ``logs``, measured against gap-free 7-day medians."""
    day = named_struct(
        weekday="day % 7",
        x="x",
        week="IF(day >= 3, sort_array(slice(logs, day - 2, 7)), array())",
    )
    days = series.selectExpr(f"inline(transform(logs, (x, day) -> {day}))").filter(
        "size(week) = 7 AND get(week, 0) > 0"
    )
    # An exact median stores a count per distinct value, which is cheap for low-cardinality integer logs.
    weekday_offsets = dict(
        aggregate(days, ["weekday"], excess="floor(median(x - week[3]))").collect()
    )
    offsets = ", ".join(f"{weekday_offsets.get(weekday, 0)}L" for weekday in range(7))
    return derive(
        series,
        logs=f"transform(logs, (x, day) -> IF(x > 0, greatest(x - array({offsets})[day % 7], 1), 0))",
    )


def _with_intent(changes: DataFrame) -> DataFrame:
    return derive(changes, intent=map_labels("change", _DIRECTIONS))


def _explode_match_dates(logged_edits: DataFrame, rules: Rules) -> DataFrame:
    return derive(
        logged_edits,
        shift_date=f"explode({days_around('edit_date', rules.stop_match_days)})",
    )

"""Detect stop dates from daily spend alone and reconcile them with the edit log, which misses many stops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from adswing.functions.dates import between, between_utc, days_around, utc_date
from adswing.functions.expressions import first_matching_label, literal
from adswing.functions.metrics import ratio, total
from adswing.operators.delivery import CAMPAIGN_OBJECT_KEYS, get_facts_for_dates
from adswing.operators.timeline import get_logged_stops
from adswing.periods import Periods
from adswing.relational.frames import (
    aggregate,
    derive,
    scale_shuffle_partitions,
    look_up,
    project,
)
from adswing.rules import Rules
from adswing.sources.tables import Tables

# A task that aggregates and searches its series holds two hash tables and two sorts, so use more, smaller partitions.
_SERIES_PARTITION_FACTOR = 6


def aggregate_daily_spend(tables: Tables, periods: Periods) -> DataFrame:
    """Sum exact spend per campaign object and day, from ``periods.prev_start`` to ``periods.curr_end``.

    The result is partitioned by object, so :func:`find_stops` needs no extra shuffle. Members have about one fact row
    per day and are aggregated after repartitioning. Campaigns are pre-aggregated by day to avoid skew from hot keys.
    """
    facts = get_facts_for_dates(
        tables, between("date_utc", periods.prev_start, periods.curr_end)
    )
    keys = [*CAMPAIGN_OBJECT_KEYS, "date_utc"]
    partitions = scale_shuffle_partitions(facts, _SERIES_PARTITION_FACTOR)
    members = facts.filter("detail_type != 'campaign'").repartition(
        partitions, *CAMPAIGN_OBJECT_KEYS
    )
    daily_member_spend = aggregate(members, keys, spend=total("spend"))
    daily_campaign_spend = aggregate(
        facts.filter("detail_type = 'campaign'"), keys, spend=total("spend")
    )
    return daily_member_spend.unionByName(
        daily_campaign_spend.repartition(partitions, *CAMPAIGN_OBJECT_KEYS)
    )


def find_stops(
    daily_spend: DataFrame, keys: Sequence[str], last_day: date, rules: Rules
) -> DataFrame:
    """Return the ``stop_date`` of each series with a sustained drop to near zero, and its mean spend before and after.

    A series runs from its first day with positive spend to ``last_day``; missing days count as 0. Candidates are days
    that follow a positive-spend day and meet the stop thresholds. The change point is the candidate with the largest
    cumulative sum of deviations from the series mean (CUSUM; Page, 1954), with ties going to the earliest. Window
    partitions are small, since a series has at most one row per day.
    """
    window = f"PARTITION BY {', '.join(keys)}"
    series = derive(
        daily_spend,
        first_day=f"min(IF(spend > 0, date_utc, NULL)) OVER ({window} ORDER BY date_utc)",
    )
    splits = derive(
        series.filter("first_day IS NOT NULL"),
        before_days="datediff(date_utc, first_day) + 1",
        after_days=f"datediff({literal(last_day)}, date_utc)",
        before=f"sum(spend) OVER ({window} ORDER BY date_utc)",
        after=f"sum(spend) OVER ({window}) - sum(spend) OVER ({window} ORDER BY date_utc)",
    )
    # Cross-multiply instead of dividing to keep comparisons of means exact.
    numerator, denominator = Fraction(str(rules.trickle_fraction)).as_integer_ratio()
    candidates = splits.filter(
        f"spend > 0 AND after_days >= {rules.min_stopped_days} AND before >= {rules.min_member_spend} "
        f"AND after * before_days * {denominator} <= before * after_days * {numerator}"
    )
    cusum_score = "before * after_days - after * before_days"
    ranked = derive(
        candidates,
        choice=f"row_number() OVER ({window} ORDER BY {cusum_score} DESC, date_utc)",
    )
    means = {
        f"{side}_daily": ratio(side, f"{side}_days") for side in ("before", "after")
    }
    return project(
        ranked.filter("choice = 1"), keys, stop_date="date_add(date_utc, 1)", **means
    )


def get_logged_stop_days(
    edit_history: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Return logged stops in or near the periods, keeping the lowest ``edit_id`` per object and ``stopped_on`` date."""
    margin = timedelta(rules.stop_match_days)
    edits = edit_history.filter(
        between_utc("edited_at", periods.prev_start - margin, periods.curr_end + margin)
    )
    stops = get_logged_stops(
        edits, edit_id="edit_id", stopped_on=utc_date("edited_at")
    ).dropna()
    return aggregate(
        stops, [*CAMPAIGN_OBJECT_KEYS, "stopped_on"], edit_id="min(edit_id)"
    )


def stop_timeline(stops: DataFrame, logged_stops: DataFrame, rules: Rules) -> DataFrame:
    """Label each stop's ``source``: ``logged`` (with its ``edit_id``), else ``with_campaign``, else ``unlogged``.

    ``stops`` is read twice.
    """
    tolerance_days = rules.stop_match_days
    join_keys = [*CAMPAIGN_OBJECT_KEYS, "stop_date"]
    match_dates = derive(
        logged_stops, stop_date=f"explode({days_around('stopped_on', tolerance_days)})"
    )
    campaign_stops = project(
        stops.filter("detail_type = 'campaign'"),
        ["campaign_name"],
        campaign_stop="stop_date",
    )
    with_edits = look_up(
        stops,
        aggregate(match_dates, join_keys, edit_id="min(edit_id)"),
        join_keys,
        "left",
    )
    source_conditions = {
        "logged": "edit_id IS NOT NULL",
        "with_campaign": f"detail_type != 'campaign' AND abs(datediff(stop_date, campaign_stop)) <= {tolerance_days}",
    }
    joined = look_up(with_edits, campaign_stops, ["campaign_name"], "left")
    return derive(
        joined, source=first_matching_label(source_conditions, "unlogged")
    ).drop("campaign_stop")


def compute_stop_date_agreement(
    stops: DataFrame, logged_stops: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Measure agreement between detected and logged stop dates per ``detail_type``.

    Counts objects with a stop ``logged`` early enough to evaluate, those that also have a detected stop (``dated``),
    and those detected ``near`` the edit or ``on_the_day``. An object may still deliver on the day of the edit, so the
    next day also counts as a same-day match. ``mean_days_off`` covers detected stops only. A logged stop goes
    undetected if it was reverted, had no effect, or applied to an object with too little spend.
    """
    cutoff = periods.curr_end - timedelta(rules.min_stopped_days)
    joined = look_up(
        logged_stops.filter(between("stopped_on", periods.prev_start, cutoff)),
        stops,
        CAMPAIGN_OBJECT_KEYS,
        "left",
    )
    error_days = (
        "greatest(datediff(stopped_on, stop_date), datediff(stop_date, stopped_on) - 1)"
    )
    return aggregate(
        aggregate(joined, CAMPAIGN_OBJECT_KEYS, days_off=f"min({error_days})"),
        ["detail_type"],
        logged="count(*)",
        dated="count(days_off)",
        near=f"count_if(days_off <= {rules.stop_match_days})",
        on_the_day="count_if(days_off = 0)",
        mean_days_off="avg(days_off)",
    )

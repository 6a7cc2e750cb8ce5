"""Flag the (country, OS, app) segments whose period-over-period change meets the trigger threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.functions.expressions import first_matching_label
from adswing.functions.metrics import ratio
from adswing.operators.compare import (
    PERIOD_PREFIXES,
    pivot_periods,
    round_for_report,
    add_pct_change,
)
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.relational.frames import cast_decimals_to_double, derive, look_up, project
from adswing.relational.ranking import number_rows, build_sort_order, top_n_rows
from adswing.rules import Rules


def pivot_segment_totals(
    region_feed: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Sum spend and new users per segment, pivoted by period."""
    return cast_decimals_to_double(pivot_periods(region_feed, keys, FEED_MEASURES))


def add_segment_cpi(totals: DataFrame) -> DataFrame:
    """Add each period's cost per new user, as a ratio of sums."""
    return derive(
        totals,
        **{
            f"{period}_cpi": ratio(f"{period}_spend", f"{period}_dnu")
            for period in PERIOD_PREFIXES
        },
    )


def compare_segment_periods(totals: DataFrame, rules: Rules) -> DataFrame:
    """Add CPI, percentage changes and ``eligible``, which requires minimum spend and new users in both periods.

    A segment that launched or stopped has no baseline for comparison, so it is never eligible.
    """
    comparison = add_pct_change(add_segment_cpi(totals), ["spend", "dnu", "cpi"])
    conditions = [
        f"{period}_spend >= {rules.min_segment_spend} AND {period}_dnu > 0"
        for period in PERIOD_PREFIXES
    ]
    return derive(comparison, eligible=" AND ".join(conditions))


def filter_eligible_segments(comparison: DataFrame) -> DataFrame:
    """Keep segments with enough spend and new users to evaluate."""
    return comparison.filter("eligible").drop("eligible")


def fluctuation_trigger(comparison: DataFrame, rules: Rules) -> DataFrame:
    """Keep eligible segments whose unrounded change in CPI or new users meets the threshold in either direction."""
    return comparison.filter(is_triggered(rules)).drop("eligible")


def is_triggered(rules: Rules) -> str:
    """Return the trigger as a SQL predicate on a segment comparison. It never evaluates to null."""
    return f"(eligible AND ({_meets_change_threshold('cpi', rules)} OR {_meets_change_threshold('dnu', rules)})) IS TRUE"


def add_trigger_labels(triggered: DataFrame, rules: Rules) -> DataFrame:
    """Add the triggering metric and the direction of its change; CPI takes precedence."""
    cpi_triggered = _meets_change_threshold("cpi", rules)
    dnu_triggered = _meets_change_threshold("dnu", rules)
    threshold = rules.move_pct
    directions = {
        "cpi_up": f"cpi_chg_pct >= {threshold}",
        "cpi_down": f"cpi_chg_pct <= {-threshold}",
        "dnu_up": f"dnu_chg_pct >= {threshold}",
    }
    return derive(
        triggered,
        trigger_metric=first_matching_label(
            {"CPI & DNU": f"{cpi_triggered} AND {dnu_triggered}", "CPI": cpi_triggered},
            "DNU",
        ),
        direction=first_matching_label(directions, "dnu_down"),
    )


def add_attribution_mode(flags: DataFrame, rules: Rules) -> DataFrame:
    """Add ``mode``, the type of change to explain: CPI ``up``, CPI ``down`` or ``volume``."""
    threshold = rules.move_pct
    modes = {
        "up": f"cpi_chg_pct >= {threshold}",
        "down": f"cpi_chg_pct <= {-threshold}",
    }
    return derive(flags, mode=first_matching_label(modes, "volume"))


def publish_flags(triggered: DataFrame, rules: Rules) -> DataFrame:
    """Label the triggered segments and round their metrics for the report.

    Labels use the unrounded changes, while the mode and spend change use the rounded values. A CPI change
    of +9.96% therefore doesn't trigger, but once rounded to +10.0% it is explained as an increase.
    """
    rounded = round_for_report(add_trigger_labels(triggered, rules))
    return add_attribution_mode(add_pct_change(rounded, ["spend"]), rules)


def get_report_order() -> list[Column]:
    """Return the report's sort order: current spend, then absolute CPI change, both descending."""
    return build_sort_order(largest=["curr_spend", "abs(cpi_chg_pct)"], then=SEGMENT)


def rank_flagged_segments(flags: DataFrame) -> DataFrame:
    """Add each flag's ``position`` in the report."""
    return number_rows(flags, get_report_order())


def top_segments(triggered: DataFrame, rules: Rules) -> DataFrame:
    """Return the top N triggered segments, ranked on unrounded metrics."""
    return top_n_rows(triggered, get_report_order(), rules.top_segments)


def mark_top_segments(df: DataFrame, top_df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's segment is in ``top_df``."""
    # Safe to broadcast: the top segments come from a limit, so their row count is bounded.
    top_lookup = F.broadcast(project(top_df, SEGMENT, **{output_col: "true"}))
    return look_up(df, top_lookup, SEGMENT, "left").fillna(False, [output_col])


def _meets_change_threshold(metric: str, rules: Rules) -> str:
    return f"abs({metric}_chg_pct) >= {rules.move_pct}"

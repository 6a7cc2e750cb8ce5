"""Evaluate the trigger for all Sunday-to-Saturday weeks at once and find streaks of flagged weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.functions.dates import week_start
from adswing.functions.metrics import total
from adswing.operators.feeds import SEGMENT
from adswing.operators.segments import (
    fluctuation_trigger,
    publish_flags,
    compare_segment_periods,
    pivot_segment_totals,
)
from adswing.relational.frames import aggregate, derive
from adswing.rules import Rules

WEEKLY_FLAG_COLUMNS = (
    *("run_date", "curr_start", "curr_end", *SEGMENT),
    *("prev_spend", "curr_spend", "prev_dnu", "curr_dnu", "prev_cpi", "curr_cpi"),
    *("cpi_chg_pct", "dnu_chg_pct", "trigger_metric", "direction", "mode"),
)


def compute_weekly_totals(region_days: DataFrame) -> DataFrame:
    """Compute exact totals and the last reported date per segment and week. Also supports streaming input."""
    with_week = derive(
        region_days.filter("p_date IS NOT NULL"), week_start=week_start("p_date")
    )
    agg_exprs = {
        "spend": total("spend"),
        "dnu": total("dnu"),
        "last_date": "max(p_date)",
    }
    return aggregate(with_week, [*SEGMENT, "week_start"], **agg_exprs)


def explode_week_periods(totals: DataFrame) -> DataFrame:
    """Emit each week twice: as the current period of its own run and as the previous period of the next run."""
    stack_expr = "stack(2, 'current', week_start, 'previous', date_add(week_start, 7))"
    tagged = totals.selectExpr("*", f"{stack_expr} AS (period_tag, curr_start)")
    return derive(
        tagged, curr_end="date_add(curr_start, 6)", run_date="date_add(curr_start, 8)"
    )


def compute_weekly_flags(
    week_periods: DataFrame, cutoff_date: Column, rules: Rules
) -> DataFrame:
    """Compute flags for every Monday run whose week ends on or before ``cutoff_date``."""
    completed_weeks = week_periods.filter(F.col("curr_end") <= cutoff_date)
    totals = pivot_segment_totals(
        completed_weeks, ["run_date", "curr_start", "curr_end", *SEGMENT]
    )
    triggered = fluctuation_trigger(compare_segment_periods(totals, rules), rules)
    return publish_flags(triggered, rules).select(*WEEKLY_FLAG_COLUMNS)


def flag_streaks(flags: DataFrame) -> DataFrame:
    """Find streaks of consecutive weeks in which a segment was flagged in the same direction."""
    # Gaps and islands: subtracting row_number weeks maps every week in a streak to the same date.
    row_number = f"row_number() OVER (PARTITION BY {', '.join(SEGMENT)}, direction ORDER BY run_date)"
    return aggregate(
        derive(flags, streak=f"date_sub(run_date, 7 * {row_number})"),
        [*SEGMENT, "direction", "streak"],
        first_run="min(run_date)",
        last_run="max(run_date)",
        weeks="count(*)",
        start_cpi="min_by(prev_cpi, run_date)",
        end_cpi="max_by(curr_cpi, run_date)",
        start_dnu="min_by(prev_dnu, run_date)",
        end_dnu="max_by(curr_dnu, run_date)",
    ).select(
        *SEGMENT,
        "first_run",
        "last_run",
        "direction",
        "weeks",
        "start_cpi",
        "end_cpi",
        "start_dnu",
        "end_dnu",
    )

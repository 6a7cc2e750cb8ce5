"""Period-over-period comparison of additive measures at any grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adswing.functions.dates import between
from adswing.functions.expressions import first_matching_label
from adswing.functions.metrics import (
    pct_change,
    per_thousand,
    ratio,
    round_half_up,
    total,
)
from adswing.periods import Periods
from adswing.relational.frames import aggregate, derive

# Maps each period's column prefix to its period tag.
PERIOD_PREFIXES = {"prev": "previous", "curr": "current"}

RATES = ("cpi", "cpm", "ipm")

# Decimal places for reported metrics, keyed by column name suffix.
REPORT_DECIMAL_PLACES = {
    "_spend": 2,
    "_dnu": 2,
    "_share": 2,
    "_chg_pp": 2,
    "_cpi": 4,
    "_cpm": 4,
    "_ipm": 4,
    "_chg_pct": 1,
}


def period_columns(*measures: str) -> list[str]:
    """Return the ``prev_`` and ``curr_`` column names for each measure."""
    return [f"{prefix}_{measure}" for measure in measures for prefix in PERIOD_PREFIXES]


def comparison_columns(*measures: str) -> list[str]:
    """Return the ``prev_``, ``curr_`` and ``_chg_pct`` column names for each measure."""
    return [
        column
        for name in measures
        for column in (*period_columns(name), f"{name}_chg_pct")
    ]


def filter_to_periods(df: DataFrame, date_column: str, periods: Periods) -> DataFrame:
    """Keep rows dated in either period. The predicate enables partition and row group pruning."""
    in_previous_period = between(date_column, periods.prev_start, periods.prev_end)
    return df.filter(
        f"{in_previous_period} OR {between(date_column, periods.curr_start, periods.curr_end)}"
    )


def tag_period(df: DataFrame, date_column: str, periods: Periods) -> DataFrame:
    """Keep rows dated in either period and label each with its ``period_tag``."""
    in_current_period = between(date_column, periods.curr_start, periods.curr_end)
    tag_expr = first_matching_label(
        {PERIOD_PREFIXES["curr"]: in_current_period}, otherwise=PERIOD_PREFIXES["prev"]
    )
    return derive(filter_to_periods(df, date_column, periods), period_tag=tag_expr)


def sum_by_period(
    tagged_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return exact sums in long format, with one row per key and period present in the input."""
    return aggregate(
        tagged_df, [*keys, "period_tag"], **{name: total(name) for name in measures}
    )


def pivot_periods(
    tagged_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return exact sums in wide format using a single aggregation. Periods without rows are zero-filled."""
    sum_exprs = {
        f"{prefix}_{measure}": total(measure, where=f"period_tag = '{tag}'")
        for measure in measures
        for prefix, tag in PERIOD_PREFIXES.items()
    }
    return aggregate(tagged_df, keys, **sum_exprs)


def add_delivery_rates(df: DataFrame, rates: Sequence[str] = RATES) -> DataFrame:
    """Add each period's cost per install (CPI), and cost (CPM) and installs (IPM) per thousand impressions."""
    rate_exprs = {}
    for prefix in PERIOD_PREFIXES:
        formulas = {
            "cpi": ratio(f"{prefix}_spend", f"{prefix}_installs"),
            "cpm": per_thousand(f"{prefix}_spend", f"{prefix}_impressions"),
            "ipm": per_thousand(f"{prefix}_installs", f"{prefix}_impressions"),
        }
        rate_exprs |= {f"{prefix}_{rate}": formulas[rate] for rate in rates}
    return derive(df, **rate_exprs)


def add_pct_change(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each measure's percent change; null where the previous value is zero or null."""
    return derive(
        df,
        **{f"{name}_chg_pct": pct_change(*period_columns(name)) for name in measures},
    )


def add_spend_share(df: DataFrame) -> DataFrame:
    """Add each period's spend as a percentage of ``prev_total`` or ``curr_total``."""
    return derive(
        df,
        **{
            f"{prefix}_share": f"100 * {_spend_fraction(prefix)}"
            for prefix in PERIOD_PREFIXES
        },
    )


def share_shift(df: DataFrame) -> DataFrame:
    """Add the change in spend share in percentage points; null if either period's total is zero."""
    return derive(
        df,
        share_chg_pp=f"100 * ({_spend_fraction('curr')} - {_spend_fraction('prev')})",
    )


def round_for_report(df: DataFrame) -> DataFrame:
    """Round metrics to report precision. The diagnosis is based on these rounded values."""
    rounded_exprs = {
        column: round_half_up(column, decimal_places)
        for column in df.columns
        for suffix, decimal_places in REPORT_DECIMAL_PLACES.items()
        if column.endswith(suffix)
    }
    return derive(df, **rounded_exprs)


def _spend_fraction(prefix: str) -> str:
    return ratio(f"{prefix}_spend", f"{prefix}_total")

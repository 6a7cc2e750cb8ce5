"""Count and filter flags for the report's summary page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.operators.segments import get_report_order
from adswing.relational.frames import aggregate, derive
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.rules import Rules

COUNTERS = ("flags", "cpi_up", "cpi_down", "dnu_moves")


def filter_segments(
    flags: DataFrame, os: str | Column | None = None, app_id: str | Column | None = None
) -> DataFrame:
    """Filter flags by OS, app or both. A null or empty filter value matches all rows."""
    for column, value in {"os": F.lit(os), "app_id": F.lit(app_id)}.items():
        flags = flags.filter(
            (F.coalesce(value, F.lit("")) == "") | (F.col(column) == value)
        )
    return flags


def lead_app(flags: DataFrame) -> Column:
    """Return the ``app_id`` of the first flag in report order, as a scalar subquery."""
    return flags.orderBy(*get_report_order()).limit(1).select("app_id").scalar()


def compute_summary_counts(flags: DataFrame, rules: Rules) -> DataFrame:
    """Return one row with counts of flags, CPI increases and decreases, and DNU changes that meet the threshold."""
    return aggregate(flags, [], **_count_exprs(rules))


def summary_by_filter(flags: DataFrame, rules: Rules) -> DataFrame:
    """Compute summary counts for each combination of OS and app filters, including "all" for either."""
    indicators = {"all_os": "grouping(os) = 1", "all_apps": "grouping(app_id) = 1"}
    subtotals = flags.groupingSets(
        [["os", "app_id"], ["os"], ["app_id"]], "os", "app_id"
    ).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in (indicators | _count_exprs(rules)).items()
        )
    )
    # A cube emits no grand total for empty input, but the summary page must still show zeros.
    grand_total = derive(
        compute_summary_counts(flags, rules), all_os="true", all_apps="true"
    )
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return combined.select(*indicators, "os", "app_id", *COUNTERS)


def get_facet_values(flags: DataFrame) -> DataFrame:
    """Return the distinct OS and app filter values, ranked lexicographically within each facet."""
    unpivot_expr = (
        "stack(2, 'os', os, 'app_id', coalesce(app_id, '')) AS (facet, facet_value)"
    )
    facet_values = flags.selectExpr(unpivot_expr).distinct()
    return number_rows_per_group(
        facet_values, ["facet"], build_sort_order(then=["facet_value"])
    )


def compute_run_counts(flags: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row with a run's flag count and drill-down row count."""
    rows = flags.selectExpr("true AS is_flag").unionByName(
        details.selectExpr("false AS is_flag")
    )
    return aggregate(
        rows, [], flags="count_if(is_flag)", detail_rows="count_if(NOT is_flag)"
    )


def _count_exprs(rules: Rules) -> dict[str, str]:
    return {
        "flags": "count(*)",
        "cpi_up": "count_if(mode = 'up')",
        "cpi_down": "count_if(mode = 'down')",
        "dnu_moves": f"count_if(abs(dnu_chg_pct) >= {rules.move_pct})",
    }

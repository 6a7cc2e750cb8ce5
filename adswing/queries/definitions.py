"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The files in ``sql`` share no code with the Spark operators, and the tests compare the results of the
two implementations. The SQL files hard-code the default thresholds.

A file may select from ``periods``, a single row with the four boundary dates, and from the files listed in
its ``-- uses:`` header. ``-- over: weeks`` selects one-week periods, ``-- over: earlier weeks`` selects the
previous run's weeks, and ``-- over: backfill`` repeats the statement for the weeks of every backfill run.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from functools import cache
from importlib import resources

from adswing.periods import Periods
from adswing.queries.settings import DEFAULTS, Settings

# Generated text and estimate columns that each query's reference SQL omits.
COLUMNS_NOT_IN_SQL = {
    "headline": ("headline",),
    "evidence_lines": ("line_text",),
    "segment_diagnosis": ("headline", "reason_text", "evidence_text"),
    "segment_report": ("line_text",),
    "client_summary": ("summary",),
    "country_summary": ("summary",),
    "biweekly_attribution_report": ("headline",),
    "weekly_client_report": ("summary",),
    "graded_evidence_lines": ("line_text",),
    "weekly_client_briefing": ("line_html",),
    "creative_theme_from_name": ("guessed_theme",),
    "expected_bundle_installs": ("expected_installs",),
    "approx_bundle_reach": ("prev_bundles", "curr_bundles", "all_bundles"),
    "approx_cpm_quantiles": ("cpm_p50", "cpm_p90"),
}


def get_query_sql(name: str, settings: Settings = DEFAULTS) -> str:
    """Return a self-contained SQL statement for the query ``name``."""
    run_periods = {
        "": [settings.periods],
        "weeks": [settings.weeks],
        "earlier weeks": [Periods.weeks_before(settings.weeks.curr_start)],
        "backfill": [
            Periods.weeks_before(run_date) for run_date in settings.backfill_dates
        ],
    }[_get_header_field(name, "over")]
    return "\nUNION ALL\n".join(
        f"SELECT * FROM (\n{build_sql_statement(name, periods)})"
        for periods in run_periods
    )


def build_sql_statement(name: str, periods: Periods) -> str:
    """Build a SQL file's statement for the given periods, with all its dependencies as CTEs."""
    date_columns = ", ".join(
        f"DATE '{day}' AS {bound}" for bound, day in asdict(periods).items()
    )
    ctes = [
        f"periods AS (SELECT {date_columns})",
        *(f"{dep} AS (\n{_read_sql_file(dep)})" for dep in _resolve_dependencies(name)),
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql_file(name)})"


@cache
def _read_sql_file(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _get_header_field(name: str, field: str) -> str:
    match = re.search(rf"^-- {field}: (.+)$", _read_sql_file(name), re.MULTILINE)
    return match[1] if match else ""


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's direct and transitive dependencies in topological order."""
    direct_deps = re.findall(r"\w+", _get_header_field(name, "uses"))
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )

"""Detect changes between two published versions of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.expressions import first_matching_label
from adswing.operators.diagnosis import DRIVER_COLUMNS
from adswing.operators.feeds import SEGMENT
from adswing.relational.frames import aggregate, look_up, project

FLAG_KEYS = ("curr_end", *SEGMENT)
_METRIC_COLUMNS = ("cpi_chg_pct", "dnu_chg_pct")
_DIAGNOSIS_COLUMNS = ("mode", "reason_kinds", *DRIVER_COLUMNS)


def get_published_results(flags: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Return each flag's published metrics and diagnosis as the struct ``stated``. Inputs may span any periods."""
    diagnosis_details = diagnosis.select(*FLAG_KEYS, *_DIAGNOSIS_COLUMNS).drop("mode")
    published = look_up(
        flags.select(*FLAG_KEYS, *_METRIC_COLUMNS, "mode"),
        diagnosis_details,
        FLAG_KEYS,
        "left",
    )
    return project(
        published,
        FLAG_KEYS,
        stated=f"struct({', '.join((*_METRIC_COLUMNS, *_DIAGNOSIS_COLUMNS))})",
    )


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two :func:`get_published_results` outputs, returning each flag's versions and most significant ``change``.

    In order of precedence: ``added`` or ``withdrawn``, ``rediagnosed`` if the mode, a reason or a driver differs,
    ``restated`` if only a published metric differs, and otherwise ``unchanged``.
    """
    unioned = project(old, FLAG_KEYS, old="stated").unionByName(
        project(new, FLAG_KEYS, new="stated"), allowMissingColumns=True
    )

    def any_changed_expr(fields: tuple[str, ...]) -> str:
        return " OR ".join(
            f"old.{field} IS DISTINCT FROM new.{field}" for field in fields
        )

    conditions = {
        "added": "old IS NULL",
        "withdrawn": "new IS NULL",
        "rediagnosed": any_changed_expr(_DIAGNOSIS_COLUMNS),
        "restated": any_changed_expr(_METRIC_COLUMNS),
    }
    output_fields = ("mode", *_METRIC_COLUMNS, "reason_kinds")
    version_columns = {
        f"{version}_{field}": f"{version}.{field}"
        for field in output_fields
        for version in ("old", "new")
    }
    paired = aggregate(unioned, FLAG_KEYS, old="max(old)", new="max(new)")
    return project(
        paired,
        FLAG_KEYS,
        change=first_matching_label(conditions, "unchanged"),
        **version_columns,
    )

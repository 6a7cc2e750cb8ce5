"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adswing.queries import (
    advice,
    audits,
    cohort,
    diagnosis,
    drilldown,
    estimates,
    feeds,
    reports,
    segments,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        segments,
        drilldown,
        diagnosis,
        advice,
        cohort,
        audits,
        estimates,
        reports,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

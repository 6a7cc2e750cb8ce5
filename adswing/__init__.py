"""Detect and explain period-over-period changes in app-install advertising metrics with Spark."""

from adswing.periods import Periods
from adswing.rules import CohortTokens, Rules

__all__ = ["CohortTokens", "Periods", "Rules"]

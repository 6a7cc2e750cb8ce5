"""Date and threshold settings for the built-in queries."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from adswing.operators.delivery import DETAIL_TYPES
from adswing.periods import Periods
from adswing.plans.attribution import (
    ASSESSMENT_MATERIALIZED_STEPS,
    DIAGNOSIS_MATERIALIZED_STEPS,
    Attribution,
)
from adswing.rules import CohortTokens, Rules
from adswing.sources.tables import TableFolder


@dataclass(frozen=True)
class Settings:
    """Query settings. The current period ends on the last Saturday before ``run_date``."""

    run_date: date = date(2026, 7, 13)
    period_days: int = 14
    rules: Rules = Rules()
    tokens: CohortTokens = CohortTokens()

    @property
    def weeks(self) -> Periods:
        """The two one-week periods compared by the weekly and cohort queries."""
        return Periods.weeks_before(self.run_date)

    @property
    def periods(self) -> Periods:
        """The two periods of ``period_days`` days compared by all other queries."""
        return Periods.ending(self.weeks.curr_end, self.period_days)

    @property
    def backfill_dates(self) -> list[date]:
        """The run dates of a trial backfill: ``run_date``, the three weekly runs before it and the one after."""
        return self.run_dates(back=3, ahead=1)

    def run_dates(self, back: int, ahead: int = 0) -> list[date]:
        """Return weekly run dates from ``back`` weeks before ``run_date`` through ``ahead`` weeks after it."""
        return [
            self.run_date + timedelta(weeks=offset)
            for offset in range(-back, ahead + 1)
        ]

    def tables(self, spark: SparkSession, data_dir: str) -> TableFolder:
        """Return the input tables for a query that only reads dates within the comparison periods."""
        return TableFolder(spark, data_dir, self.periods)

    def attribution(
        self,
        spark: SparkSession,
        data_dir: str,
        kinds: Sequence[str] = DETAIL_TYPES,
        top_only: bool = False,
        store: Collection[str] = (),
    ) -> Attribution:
        """Build the attribution plan for an input directory using these settings."""
        return Attribution(
            self.tables(spark, data_dir),
            self.periods,
            self.rules,
            kinds,
            top_only,
            store,
        )

    def explanation(self, spark: SparkSession, data_dir: str) -> Attribution:
        """Build the attribution plan for driver selection, which reads flags and details several times."""
        return self.attribution(spark, data_dir, store=DIAGNOSIS_MATERIALIZED_STEPS)

    def market_analysis(
        self, spark: SparkSession, data_dir: str, *extra_steps: str
    ) -> Attribution:
        """Build the attribution plan for driver selection and market comparison, also materializing ``extra_steps``."""
        return self.attribution(
            spark, data_dir, store=ASSESSMENT_MATERIALIZED_STEPS.union(extra_steps)
        )


DEFAULTS = Settings()

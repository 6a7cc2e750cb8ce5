"""Publishing the weekly archive under stable table names, and restating a week for late-arriving data."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adswing.operators.restatement import (
    FLAG_KEYS,
    report_changes,
    get_published_results,
)
from adswing.periods import Periods
from adswing.plans import history
from adswing.rules import Rules
from adswing.sources.catalog import DATABASE, ReportCatalog
from adswing.sources.keyed import KeyedTable
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import REPORT_INPUTS
from adswing.sources.tables import Tables, read_validated_tables


class PublishedHistory:
    """Exposes the archive as ``history_flags``, ``history_details``, ``history_diagnosis`` and ``history_summary``.

    Freshness isn't checked here: a week may be published with incomplete data and restated once the rest arrives.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, database: str = DATABASE
    ) -> None:
        self._spark = spark
        self.catalog = ReportCatalog(
            ReportStore(spark, output_dir, history.REPORT_NAME), database
        )
        self.changes = KeyedTable(spark, f"{output_dir}/restatement/changes", FLAG_KEYS)
        self._sent = KeyedTable(spark, f"{output_dir}/restatement/sent", FLAG_KEYS)

    def publish(
        self,
        source: str | Tables,
        periods: Periods,
        generated: datetime | None = None,
        rules: Rules = Rules(),
    ) -> ReportRun:
        """Write a week's report and refresh the catalog, replacing any previous run for that week."""
        tables = read_validated_tables(self._spark, source, REPORT_INPUTS, periods)
        report = history.write_report_tables(
            tables, self.catalog.store, periods, generated, rules
        )
        self.catalog.refresh()
        return report

    def is_published(self, periods: Periods) -> bool:
        """Return whether the week has been published with its diagnosis table, which a backfill omits."""
        report = self.catalog.store.find(periods)
        return report is not None and "diagnosis" in report.schemas

    def restate(
        self,
        source: str | Tables,
        periods: Periods,
        generated: datetime | None = None,
        rules: Rules = Rules(),
    ) -> DataFrame:
        """Republish a week, and write a before/after diff of every flag across all weeks to ``changes``.

        The published results are snapshotted first, so retrying an interrupted restatement still compares against
        what the client had, not against the output of the first attempt.
        """
        tables = read_validated_tables(self._spark, source, REPORT_INPUTS, periods)
        if not self.is_published(periods):
            raise LookupError(
                f"the week ending {periods.curr_end} hasn't been published yet"
            )
        if self._sent.note() == self.changes.note():
            self.catalog.refresh()
            self._sent.upsert(
                self._shown(), note={"restatement": uuid.uuid4().hex}, replace=True
            )
        self.publish(tables, periods, generated, rules)
        changes = report_changes(self._sent.read(), self._shown())
        return self.changes.upsert(changes, note=self._sent.note(), replace=True)

    def _shown(self) -> DataFrame:
        return get_published_results(
            self.catalog.table("flags"), self.catalog.table("diagnosis")
        )

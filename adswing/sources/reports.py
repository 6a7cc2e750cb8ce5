"""Report storage: one set of tables per period, replaced atomically on each rerun."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adswing.periods import Periods
from adswing.session import run_concurrently
from adswing.sources.commits import CommitLog, Record, read_committed, list_subfolders


@dataclass(frozen=True)
class ReportRun:
    """A completed report run. Each table is a plain Parquet folder under ``folder``."""

    spark: SparkSession = field(repr=False)
    folder: str
    periods: Periods
    generated: str
    schemas: Mapping[str, Record] = field(repr=False)

    def table(self, name: str) -> DataFrame:
        """Read one of the run's tables, including the run metadata columns."""
        return read_committed(self.spark, self.schemas[name], f"{self.folder}/{name}")

    def unstamped(self, name: str) -> DataFrame:
        """Read one of the run's tables without the run metadata columns."""
        return self.table(name).drop(*asdict(self.periods), "generated")


class ReportStore:
    """Stores the runs of one report under ``output_dir/report/PERIOD/RUN/TABLE``."""

    def __init__(self, spark: SparkSession, output_dir: str, report: str) -> None:
        self.spark = spark
        self.report = report
        self.folder = f"{output_dir}/{report}"

    def publish(
        self,
        periods: Periods,
        tables: Mapping[str, DataFrame],
        generated_at: datetime | None = None,
    ) -> ReportRun:
        """Write a run and commit it as the period's active run, replacing any previous one.

        Every row gets metadata columns for the periods and ``generated_at``, which defaults to the current UTC time.
        """
        run_name = f"run-{uuid.uuid4().hex}"
        period_folder = self._period_folder(periods)
        timestamp = (generated_at or datetime.now(UTC)).strftime("%Y-%m-%d %H:%M")
        metadata_cols = {
            name: F.lit(value)
            for name, value in {**asdict(periods), "generated": timestamp}.items()
        }

        def write_table(name: str) -> Record:
            output_df = tables[name].withColumns(metadata_cols)
            output_df.write.parquet(f"{period_folder}/{run_name}/{name}")
            return output_df.schema.jsonValue()

        schemas = dict(zip(tables, run_concurrently(self.spark, write_table, tables)))
        period_dates = {name: day.isoformat() for name, day in asdict(periods).items()}
        commit = {
            "run": run_name,
            "periods": period_dates,
            "generated": timestamp,
            "schemas": schemas,
        }
        CommitLog(self.spark, period_folder).append(commit)
        return self._publication(period_folder, commit)

    def find(self, periods: Periods) -> ReportRun | None:
        """Return the active run for the current period, or None if no run has been committed."""
        return self._in_force(self._period_folder(periods))

    def publications(self) -> list[ReportRun]:
        """Return the active run for each period, oldest period first."""
        runs = map(self._in_force, self._period_folders())
        return [run for run in runs if run]

    def read(self, table: str) -> DataFrame:
        """Read a table across the active runs of all periods."""
        matching_runs = [run for run in self.publications() if table in run.schemas]
        if not matching_runs:
            raise LookupError(f"no report in {self.folder} has a table {table}")
        paths = (f"{run.folder}/{table}" for run in matching_runs)
        return read_committed(self.spark, matching_runs[-1].schemas[table], *paths)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted run folders. A retention job may delete them while no job is writing."""
        run_paths = (
            f"{folder}/{run}"
            for folder in self._period_folders()
            for run in list_subfolders(self.spark, folder)
        )
        active_paths = {run.folder for run in self.publications()}
        return [path for path in run_paths if path not in active_paths]

    def _period_folder(self, periods: Periods) -> str:
        return f"{self.folder}/{periods.curr_start}_{periods.curr_end}"

    def _period_folders(self) -> list[str]:
        return [
            f"{self.folder}/{name}" for name in list_subfolders(self.spark, self.folder)
        ]

    def _in_force(self, period_folder: str) -> ReportRun | None:
        commit = CommitLog(self.spark, period_folder).latest()
        return self._publication(period_folder, commit) if commit else None

    def _publication(self, period_folder: str, commit: Record) -> ReportRun:
        periods = Periods(
            **{name: date.fromisoformat(day) for name, day in commit["periods"].items()}
        )
        folder = f"{period_folder}/{commit['run']}"
        return ReportRun(
            self.spark, folder, periods, commit["generated"], commit["schemas"]
        )

"""Register a stored report's tables under stable names in the session catalog, for SQL-only consumers.

Each name is a view over an external table whose partitions point to committed runs. All views filter on one shared
view that lists the active runs, so a single catalog update switches every table atomically.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adswing.functions.expressions import identifier, literal
from adswing.sources.commits import qualify_path
from adswing.sources.reports import ReportRun, ReportStore

DATABASE = "adswing"


class ReportCatalog:
    """Exposes each table ``TABLE`` of the active runs as ``database.REPORT_TABLE``. No files are copied or deleted."""

    def __init__(self, store: ReportStore, database: str = DATABASE) -> None:
        self.store = store
        self._database = identifier(database)
        self._home = f"{store.folder}/_catalog"
        self._sql = store.spark.sql
        self._switch = self.name("runs_in_force")

    def name(self, table: str) -> str:
        """Return the qualified SQL name of a report table."""
        return f"{self._database}.{identifier(f'{self.store.report}_{table}')}"

    def table(self, table: str) -> DataFrame:
        """Return a snapshot of the table's view. The DataFrame stays valid through one subsequent refresh."""
        return self.store.spark.table(self.name(table))

    def refresh(self) -> None:
        """Point the views at the store's active runs, creating the views if needed.

        Readers see the previous data until the final step, so an interrupted refresh is safe to retry. Call this after
        publishing and, if the catalog is not persistent, at the start of each session.
        """
        runs = self.store.publications()
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {self._location(self._home)}"
        )
        self._sql(
            f"CREATE VIEW IF NOT EXISTS {self._switch} AS {_build_run_list_sql([])}"
        )
        visible_runs = set(self.store.spark.table(self._switch).first().runs)
        for table in dict.fromkeys(table for run in runs for table in run.schemas):
            self._register(
                table, [run for run in runs if table in run.schemas], visible_runs
            )
        self._sql(f"ALTER VIEW {self._switch} AS {_build_run_list_sql(runs)}")

    def _register(
        self, table: str, runs: Sequence[ReportRun], visible_runs: Collection[str]
    ) -> None:
        # Use the latest run's schema. A schema change creates a new external table, so no table has to be dropped.
        schema = StructType.fromJson(runs[-1].schemas[table]).toNullable()
        columns_ddl = schema.toDDL()
        versioned_name = f"{table}_files_{zlib.crc32(columns_ddl.encode()):08x}"
        external_table = self.name(versioned_name)
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({columns_ddl}, report_run STRING) USING parquet "
            f"PARTITIONED BY (curr_end, report_run) LOCATION {self._location(f'{self._home}/{versioned_name}')}"
        )

        expected = {
            (str(run.periods.curr_end), _get_run_name(run)): f"{run.folder}/{table}"
            for run in runs
        }
        partitions = (
            row.partition.split("/")
            for row in self._sql(f"SHOW PARTITIONS {external_table}").collect()
        )
        existing = {
            tuple(part.partition("=")[2] for part in parts) for parts in partitions
        }
        if to_add := [
            f"{_build_partition_spec(*key)} LOCATION {self._location(expected[key])}"
            for key in expected.keys() - existing
        ]:
            self._sql(f"ALTER TABLE {external_table} ADD {' '.join(to_add)}")
        # Keep the partitions of runs replaced by this refresh, since in-flight queries may still be reading them.
        if to_drop := [
            _build_partition_spec(day, run)
            for day, run in existing - expected.keys()
            if run not in visible_runs
        ]:
            self._sql(f"ALTER TABLE {external_table} DROP {', '.join(to_drop)}")

        is_active = f"array_contains((SELECT runs FROM {self._switch}), report_run)"
        query = f"SELECT {', '.join(map(identifier, schema.names))} FROM {external_table} WHERE {is_active}"
        command = (
            "ALTER"
            if self.store.spark.catalog.tableExists(self.name(table))
            else "CREATE"
        )
        self._sql(f"{command} VIEW {self.name(table)} AS {query}")

    def _location(self, path: str) -> str:
        # The catalog would resolve a relative path against the database location.
        return literal(qualify_path(self.store.spark, path))


def _get_run_name(run: ReportRun) -> str:
    return run.folder.rpartition("/")[2]


def _build_run_list_sql(runs: Sequence[ReportRun]) -> str:
    return f"SELECT CAST(array({', '.join(literal(_get_run_name(run)) for run in runs)}) AS array<string>) AS runs"


def _build_partition_spec(curr_end: str, run_name: str) -> str:
    return (
        f"PARTITION (curr_end = {literal(curr_end)}, report_run = {literal(run_name)})"
    )

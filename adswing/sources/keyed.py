"""A table stored as plain Parquet that supports upserts and deletes by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.dates import week_start
from adswing.relational.frames import ROWS_PER_TASK, derive, estimate_task_count
from adswing.relational.ranking import pick
from adswing.sources.commits import CommitLog, Record, read_committed, list_subfolders

# Maps each week's partition folder name to the parts that contain its rows, oldest first.
PartsByWeek = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table: an upsert writes only its own rows, and reads return the latest row per key.

    Versions are ordered by the ``newest_by`` columns, then by commit number. In either case,
    replaying the last upsert is idempotent, so retries are safe.

    If ``dated_by`` names a key column, the table is partitioned by week; otherwise it has a single partition. A
    partition is compacted once it has more than ``max_parts`` parts, without rewriting the other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_parts: int = 32,
        dated_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = keys
        self._newest_by = newest_by
        self._max_parts = max_parts
        self._dated_by = dated_by
        self._log = CommitLog(spark, folder)

    def upsert(
        self,
        rows: DataFrame,
        withdraw: DataFrame | None = None,
        note: Record | None = None,
        replace: bool = False,
    ) -> DataFrame:
        """Upsert ``rows`` (one per key) and delete any other keys in ``withdraw``, or all other keys if ``replace``.

        Both changes go into one commit, along with the ``note`` metadata. Returns the upserted rows
        read back from storage, so callers can reuse them without recomputation.
        """
        if withdraw is not None and self._newest_by:
            raise ValueError("a withdrawal has no place in the order of newest_by")
        last_commit = self._log.latest() or {"number": 0, "weeks": {}, "note": {}}
        commit_number = last_commit["number"] + 1
        changes_df = derive(rows, _live="true")
        if withdraw is not None:
            tombstones_df = derive(withdraw.select(*self._keys), _live="false")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = derive(changes_df, _commit=f"{commit_number}L")

        retained_parts = {} if replace else last_commit["weeks"]
        new_parts = self._write(changes_df)
        commit = {
            "weeks": retained_parts
            | {
                week: retained_parts.get(week, []) + parts
                for week, parts in new_parts.items()
            },
            "schema": changes_df.schema.jsonValue(),
            "note": last_commit["note"] if note is None else note,
        }
        self._log.append(commit, commit_number)
        if any(len(parts) > self._max_parts for parts in commit["weeks"].values()):
            self.compact(self._max_parts)
        return _filter_live_rows(self._read_parts(commit, new_parts))

    def read(
        self,
        since: date | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows from the week of ``since`` onward. ``prune`` may filter out keys before the merge."""
        commit = self._last_commit()
        min_week = f"stored_week={since - timedelta(6)}" if since else ""
        weeks = {
            week: parts for week, parts in commit["weeks"].items() if week >= min_week
        }
        weeks_to_merge = _filter_weeks_by_part_count(weeks, 1)
        current_df = prune(
            self._read_parts(
                commit,
                {week: weeks[week] for week in weeks if week not in weeks_to_merge},
            )
        )
        if weeks_to_merge:
            current_df = current_df.unionByName(
                self._merged(self._read_parts(commit, weeks_to_merge), prune)
            )
        return _filter_live_rows(current_df)

    def note(self) -> Record:
        """Return the most recently committed note, or an empty dict if there is none."""
        return (self._log.latest() or {}).get("note", {})

    def compact(self, max_parts: int = 1) -> None:
        """Compact each week that has more than ``max_parts`` parts into a single part."""
        last_commit = self._last_commit()
        weeks_to_compact = _filter_weeks_by_part_count(last_commit["weeks"], max_parts)
        compacted_parts = self._write(
            self._merged(self._read_parts(last_commit, weeks_to_compact)).filter(
                "_live"
            )
        )
        retained_parts = {
            week: parts
            for week, parts in last_commit["weeks"].items()
            if week not in weeks_to_compact
        }
        self._log.append(
            {**last_commit, "weeks": retained_parts | compacted_parts},
            last_commit["number"] + 1,
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders. A retention job may delete them while no job is writing."""
        active_paths = set(self._paths((self._log.latest() or {}).get("weeks", {})))
        stored_paths = (
            self._paths(self._weeks_in(part))
            for part in list_subfolders(self._spark, self._folder)
        )
        return [
            path for paths in stored_paths for path in paths if path not in active_paths
        ]

    def _last_commit(self) -> Record:
        commit = self._log.latest()
        if commit is None:
            raise LookupError(f"nothing has been stored in {self._folder} yet")
        return commit

    def _write(self, df: DataFrame) -> PartsByWeek:
        part = f"part-{uuid.uuid4().hex}"
        path = f"{self._folder}/{part}"
        if self._dated_by:
            derive(df, stored_week=week_start(self._dated_by)).write.partitionBy(
                "stored_week"
            ).parquet(path)
        else:
            # Avoid partitionBy, which buffers and sorts each task's rows even if the partition value is constant.
            df.write.parquet(f"{path}/stored_week=all")
        return self._weeks_in(part)

    def _weeks_in(self, part: str) -> PartsByWeek:
        return {
            week: [part]
            for week in list_subfolders(self._spark, f"{self._folder}/{part}")
        }

    def _paths(self, weeks: PartsByWeek) -> list[str]:
        return [
            f"{self._folder}/{part}/{week}"
            for week, parts in weeks.items()
            for part in parts
        ]

    def _read_parts(self, commit: Record, weeks: PartsByWeek) -> DataFrame:
        return read_committed(self._spark, commit["schema"], *self._paths(weeks))

    def _merged(
        self,
        stored_df: DataFrame,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        # Deduplication requires a sort, and versions compress so well that one file split may hold too many to sort.
        num_tasks = estimate_task_count(stored_df, ROWS_PER_TASK)
        versions_df = (
            prune(stored_df).repartition(num_tasks, *self._keys)
            if num_tasks > 1
            else prune(stored_df)
        )
        return pick(
            versions_df,
            self._keys,
            f"({', '.join([*self._newest_by, '_commit', '_live'])})",
        )


def _filter_weeks_by_part_count(weeks: PartsByWeek, threshold: int) -> PartsByWeek:
    return {week: parts for week, parts in weeks.items() if len(parts) > threshold}


def _filter_live_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("_live").drop("_live", "_commit")

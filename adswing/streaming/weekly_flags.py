"""Streaming weekly flags, updated incrementally as BI rows arrive."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adswing.operators import weekly
from adswing.operators.feeds import PLATFORMS, SEGMENT, union_platform_feeds
from adswing.relational.frames import aggregate, look_up
from adswing.rules import Rules
from adswing.sources.keyed import KeyedTable
from adswing.sources.schemas import REGION_FEEDS
from adswing.sources.tables import NewFileValidator, read_stream
from adswing.streaming.runner import TriggerConfig, start_update_stream

_RUN_KEYS = ("run_date", *SEGMENT)


class WeeklyFlags:
    """Maintains the weekly flags by streaming both region feeds.

    A week is published only once both feeds reach its Saturday. After that, a late-arriving row updates its own
    week and the next week's comparison, and flags that no longer apply are deleted.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = Rules()
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._folder = f"{output_dir}/weekly_flags"
        self._totals = KeyedTable(
            spark,
            f"{self._folder}/totals",
            [*SEGMENT, "week_start"],
            dated_by="week_start",
        )
        self._flags = KeyedTable(
            spark, f"{self._folder}/flags", _RUN_KEYS, dated_by="run_date"
        )

    def start(
        self, input_dir: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the stream."""
        feeds = (
            read_stream(self._spark, input_dir, name, trigger.files_per_batch)
            for name in REGION_FEEDS
        )
        validator = NewFileValidator(self._spark, input_dir, *REGION_FEEDS)
        return start_update_stream(
            weekly.compute_weekly_totals(union_platform_feeds(*feeds)),
            self._revise,
            self._folder,
            trigger,
            validator,
        )

    def read(self) -> DataFrame:
        """Return the flags as of the last completed batch."""
        return self._flags.read().select(*weekly.WEEKLY_FLAG_COLUMNS)

    def _revise(self, updates_df: DataFrame) -> None:
        updates_df = self._totals.upsert(updates_df)
        date_ranges = aggregate(
            updates_df, ["os"], oldest="min(week_start)", newest="max(last_date)"
        ).collect()

        # Each feed's high watermark is committed with the flags so that the two stay consistent.
        prev_watermarks = self._flags.note()
        watermarks = prev_watermarks | {
            row.os: max(prev_watermarks.get(row.os, ""), str(row.newest))
            for row in date_ranges
        }
        prev_cutoff = _get_last_complete_week_end(prev_watermarks)
        cutoff = _get_last_complete_week_end(watermarks)

        since = prev_cutoff and min(
            [prev_cutoff, *(row.oldest - timedelta(7) for row in date_ranges)]
        )
        periods_df = weekly.explode_week_periods(self._totals.read(since))

        stale_df = weekly.explode_week_periods(updates_df).filter(
            F.col("curr_end") <= F.lit(prev_cutoff)
        )
        pending_keys = stale_df.select(*_RUN_KEYS)
        if cutoff != prev_cutoff:
            unpublished_df = (
                periods_df.filter(F.col("curr_end") > F.lit(prev_cutoff))
                if prev_cutoff
                else periods_df
            )
            pending_keys = pending_keys.unionByName(unpublished_df.select(*_RUN_KEYS))
        flags = weekly.compute_weekly_flags(
            look_up(periods_df, pending_keys, _RUN_KEYS, "left_semi"),
            F.lit(cutoff),
            self._rules,
        )
        self._flags.upsert(flags, withdraw=stale_df, note=watermarks)


def _get_last_complete_week_end(watermarks: dict[str, str]) -> date | None:
    """Return the last Saturday that both platforms have reached, given each platform's latest date."""
    if any(os not in watermarks for os in PLATFORMS):
        return None
    min_watermark = date.fromisoformat(min(watermarks.values()))
    return min_watermark - timedelta((min_watermark.isoweekday() + 1) % 7)

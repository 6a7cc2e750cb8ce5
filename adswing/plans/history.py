"""The archive of weekly results: single-period writes and multi-week backfills."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.expressions import literal, named_struct
from adswing.operators import diagnosis, feeds, segments, summary
from adswing.periods import Periods
from adswing.plans.attribution import Attribution
from adswing.relational.frames import aggregate, derive
from adswing.rules import Rules
from adswing.session import run_concurrently
from adswing.sources.commits import CommitLog
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import REGION_FEEDS, REPORT_INPUTS
from adswing.sources.tables import Tables, read_validated_tables

REPORT_NAME = "history"

log = logging.getLogger(__name__)


def write_report_tables(
    tables: Tables,
    store: ReportStore,
    periods: Periods,
    generated: datetime | None = None,
    rules: Rules = Rules(),
    diagnose: bool = True,
) -> ReportRun:
    """Write a period's flags, details, summary and optional diagnosis, drilling into every flagged segment.

    Safe to rerun for late-arriving data: it fully overwrites its own period and leaves other periods unchanged.
    """
    attribution = Attribution(
        tables,
        periods,
        rules,
        store={"triggered", "details"} if diagnose else {"triggered"},
    )
    outputs = {
        "flags": segments.rank_flagged_segments(feeds.segment_key(attribution.flags)),
        "details": attribution.details,
        "summary": summary.summary_by_filter(attribution.flags, rules),
    }
    if diagnose:
        outputs["diagnosis"] = diagnosis.build_segment_diagnosis(
            attribution.conclusions
        )
    return store.publish(periods, outputs, generated)


class Backfill:
    """Backfills the archive for a list of run dates. It can be interrupted at any point and resumed.

    A week counts as published only once all its tables are committed, and is never reprocessed after
    that. A week that the feeds don't cover yet is recorded as ``refused`` and retried on every start.
    Rows are timestamped with their run date, not wall-clock time, so interruptions don't affect the output.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, run_dates: Iterable[date]
    ) -> None:
        self._spark = spark
        self._weeks = {
            run_date: Periods.weeks_before(run_date)
            for run_date in sorted(set(run_dates))
        }
        if not self._weeks or len(set(self._weeks.values())) < len(self._weeks):
            raise ValueError(
                "a backfill needs run dates that all lie in different weeks"
            )
        self.store = ReportStore(spark, output_dir, REPORT_NAME)

    def start(
        self,
        source: str | Tables,
        rules: Rules = Rules(),
        max_runs: int | None = None,
        max_concurrency: int = 2,
    ) -> None:
        """Process up to ``max_runs`` unpublished runs, oldest first."""
        date_range = self._weeks[min(self._weeks)].through(
            self._weeks[max(self._weeks)]
        )
        tables = read_validated_tables(self._spark, source, REPORT_INPUTS, date_range)
        latest_feed_date = feeds.get_latest_common_date(
            feeds.union_platform_feeds(*(tables[name] for name in REGION_FEEDS))
        )

        def process_run(run_date: date) -> None:
            weeks = self._weeks[run_date]
            try:
                if self.store.find(weeks) is None:
                    feeds.require_coverage(latest_feed_date, weeks)
                    run_timestamp = datetime.combine(run_date, time.min)
                    write_report_tables(
                        tables, self.store, weeks, run_timestamp, rules, diagnose=False
                    )
                outcome = {"status": "published"}
            except feeds.StaleFeedsError as exc:
                outcome = {"status": "refused", "reason": str(exc)}
            self._outcomes(run_date).append(outcome)
            log.info("run of %s: %s", run_date, outcome)

        pending_dates = [
            run_date for run_date in self._weeks if self.status(run_date) != "published"
        ]
        run_concurrently(
            self._spark, process_run, pending_dates[:max_runs], max_concurrency
        )

    def status(self, run_date: date) -> str:
        """Return a run's latest status: ``published``, ``refused``, or ``pending`` if none is recorded."""
        outcome = self._outcomes(run_date).latest()
        return outcome["status"] if outcome else "pending"

    def ledger(self) -> DataFrame:
        """Return one row per run date with its status and, if published, its summary and detail row counts."""
        run_structs = ", ".join(
            named_struct(
                run_date=literal(run_date),
                curr_start=literal(weeks.curr_start),
                curr_end=literal(weeks.curr_end),
                status=literal(self.status(run_date)),
            )
            for run_date, weeks in self._weeks.items()
        )
        runs = self._spark.sql(f"SELECT inline(array({run_structs}))")
        count_columns = (*summary.COUNTERS, "detail_rows")
        if not self.store.publications():
            return derive(runs, **dict.fromkeys(count_columns, "bigint(NULL)"))

        week_keys = ["curr_start", "curr_end"]
        overall_summary = self.store.read("summary").filter("all_os AND all_apps")
        detail_counts = aggregate(
            self.store.read("details"), week_keys, detail_rows="count(*)"
        )
        weekly_counts = overall_summary.select(*week_keys, *summary.COUNTERS).join(
            detail_counts, week_keys, "left"
        )
        published_counts = derive(
            weekly_counts.fillna(0, ["detail_rows"]), status="'published'"
        )
        return runs.join(published_counts, [*week_keys, "status"], "left").select(
            *runs.columns, *count_columns
        )

    def _outcomes(self, run_date: date) -> CommitLog:
        return CommitLog(self._spark, f"{self.store.folder}/_runs/{run_date}")

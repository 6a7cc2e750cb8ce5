"""Streaming exchange drill-down for each flagged segment, updated as delivery facts arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adswing.operators import drilldown, members
from adswing.operators.bridge import profile_bridge
from adswing.operators.delivery import compute_member_subtotals
from adswing.operators.feeds import SEGMENT
from adswing.periods import Periods
from adswing.plans.attribution import Attribution
from adswing.relational.broadcasts import hint_shuffle_join
from adswing.relational.frames import look_up, project, get_shuffle_partitions
from adswing.rules import Rules
from adswing.session import materialize
from adswing.sources.keyed import KeyedTable
from adswing.sources.reports import ReportStore
from adswing.sources.schemas import CAMPAIGN_FEEDS, REGION_FEEDS
from adswing.sources.tables import (
    NewFileValidator,
    Tables,
    read_validated_tables,
    read_stream,
)
from adswing.streaming.runner import TriggerConfig, start_update_stream


class MediaDrilldown:
    """Streams ``delivery_core`` for a single pair of periods, which bounds the state size.

    The flags and their campaigns are computed from the BI feeds on the first start and persisted, so all
    batches attribute delivery to the same segments. Each batch recomputes only the affected segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        periods: Periods,
        rules: Rules = Rules(),
    ) -> None:
        self._spark = spark
        self._periods = periods
        self._rules = rules
        self._folder = (
            f"{output_dir}/media_drilldown/{periods.prev_start}_{periods.curr_end}"
        )
        self._totals = KeyedTable(
            spark, f"{self._folder}/totals", ["campaign_name", "dim_name"]
        )
        self._details = KeyedTable(spark, f"{self._folder}/details", [*SEGMENT, "rank"])

    def start(
        self,
        input_dir: str,
        trigger: TriggerConfig = TriggerConfig(),
        feeds: str | Tables | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. Pass ``feeds`` if the BI feeds aren't in ``input_dir``."""
        bridge = self._settled_bridge(feeds or input_dir)
        delivery_stream = read_stream(
            self._spark, input_dir, "delivery_core", trigger.files_per_batch
        )
        totals = compute_member_subtotals(
            {"delivery_core": delivery_stream}, self._periods, ["media"]
        )
        validator = NewFileValidator(self._spark, input_dir, "delivery_core")
        return start_update_stream(
            totals, partial(self._refresh, bridge), self._folder, trigger, validator
        )

    def read(self) -> DataFrame:
        """Return the drill-down as of the last completed batch."""
        return self._details.read().select(
            *SEGMENT, "dim_name", *drilldown.MEMBER_METRIC_COLUMNS
        )

    def _settled_bridge(self, feeds: str | Tables) -> DataFrame:
        store = ReportStore(self._spark, self._folder, "links")
        report = store.find(self._periods)
        if report is None:
            tables = read_validated_tables(
                self._spark, feeds, (*REGION_FEEDS, *CAMPAIGN_FEEDS)
            )
            bridge = Attribution(tables, self._periods, self._rules).bridge
            report = store.publish(self._periods, {"bridge": bridge})
        return report.table("bridge").select(*SEGMENT, "campaign_name")

    def _refresh(self, bridge: DataFrame, updates_df: DataFrame) -> None:
        campaigns = self._totals.upsert(updates_df).select("campaign_name")
        segment_keys = bridge.join(
            hint_shuffle_join(campaigns), "campaign_name", "left_semi"
        ).select(*SEGMENT)
        # AQE would coalesce these narrow rows into one partition, leaving a single task to write every segment's ranks.
        affected_segments = materialize(
            segment_keys.repartition(
                get_shuffle_partitions(segment_keys), *SEGMENT
            ).distinct()
        )
        links = profile_bridge(look_up(bridge, affected_segments, SEGMENT, "left_semi"))
        exchanges = members.member_pivot(
            links.credit(self._totals.read(prune=links.prune))
        )
        top_exchanges = members.select_top_members(
            members.material_members(exchanges, self._rules), self._rules
        )
        # Corrections can shorten a segment's ranking, so delete any rank that this upsert doesn't rewrite.
        rank_keys = project(
            affected_segments,
            SEGMENT,
            rank=f"explode(sequence(1, {self._rules.members_kept}))",
        )
        self._details.upsert(drilldown.all_details(top_exchanges), withdraw=rank_keys)

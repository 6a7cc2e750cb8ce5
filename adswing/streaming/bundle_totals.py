"""Pre-aggregate weekly totals per campaign and publisher app, so reports don't have to rescan the daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adswing.functions.expressions import named_struct
from adswing.functions.metrics import to_decimal
from adswing.operators.delivery import BUNDLE_WEEK_KEYS, compute_weekly_bundle_totals
from adswing.relational.frames import project
from adswing.sources.keyed import KeyedTable
from adswing.sources.tables import NewFileValidator, read_stream
from adswing.streaming.runner import TriggerConfig, start_update_stream


class BundleTotals:
    """Aggregates the ``delivery_publisher`` stream by week. Late rows are never dropped."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = f"{output_dir}/bundle_totals"
        self._totals = KeyedTable(
            spark, f"{self._folder}/totals", BUNDLE_WEEK_KEYS, dated_by="week_start"
        )

    def start(
        self, input_dir: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the stream."""
        facts_df = read_stream(
            self._spark, input_dir, "delivery_publisher", trigger.files_per_batch
        )
        validator = NewFileValidator(self._spark, input_dir, "delivery_publisher")
        return start_update_stream(
            compute_weekly_bundle_totals(facts_df),
            self._totals.upsert,
            self._folder,
            trigger,
            validator,
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last completed micro-batch."""
        return self._totals.read()

    def as_facts(self) -> DataFrame:
        """Return the totals in the ``delivery_publisher`` schema, dated on the Sunday that starts each week.

        Reports that cover whole weeks can use this in place of that table and get the same results.
        """
        return project(
            self.read(),
            ["installs", "impressions", "clicks"],
            date_utc="week_start",
            campaign=named_struct(title="campaign_name"),
            publisher=named_struct(app_market_bundle="bundle"),
            gross_spend_usd=to_decimal("spend"),
        )

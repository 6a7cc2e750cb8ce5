"""Track each object's latest budget and status, to confirm pauses and blocks as they happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adswing.operators.edits import OBJECT_FIELD_KEYS, compute_edit_state
from adswing.sources.keyed import KeyedTable
from adswing.sources.tables import NewFileValidator, read_stream
from adswing.streaming.runner import TriggerConfig, start_update_stream


class EditState:
    """Maintains each object's latest state from the ``edit_history`` stream.

    An edit may be redelivered at any time, so ids are deduplicated without a watermark. Edits are
    ordered by event time, so a late edit never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = f"{output_dir}/edit_state"
        self._objects = KeyedTable(spark, f"{self._folder}/objects", OBJECT_FIELD_KEYS)

    def start(
        self, input_dir: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the stream."""
        edits_df = read_stream(
            self._spark, input_dir, "edit_history", trigger.files_per_batch
        )
        validator = NewFileValidator(self._spark, input_dir, "edit_history")
        return start_update_stream(
            compute_edit_state(edits_df),
            self._objects.upsert,
            self._folder,
            trigger,
            validator,
        )

    def read(self) -> DataFrame:
        """Return each object's state as of the last completed micro-batch."""
        return self._objects.read()

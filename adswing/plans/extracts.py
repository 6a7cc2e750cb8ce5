"""Ingestion of CSV extracts of campaign metrics into keyed tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import extracts
from adswing.session import run_concurrently, materialize
from adswing.sources.keyed import KeyedTable
from adswing.sources.schemas import check_schema

_LINE_KEYS = ("extract_id", "line_no")


class LoadResult(NamedTuple):
    """The rows written and the lines quarantined by a single load."""

    stored: DataFrame
    rejected: DataFrame


class ExtractTables:
    """The target tables for extracts, and the quarantine tables for rejected input.

    A load takes complete extracts as lines, from the ``extract_lines`` table or from
    :func:`adswing.sources.csv_files.read_extract_folder`. Every table is upserted by key, so loads are
    idempotent: rerunning a completed or interrupted load neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self.records = KeyedTable(spark, f"{output_dir}/records", _LINE_KEYS)
        self.campaign_daily = KeyedTable(
            spark,
            f"{output_dir}/campaign_daily",
            extracts.RECORD_KEY,
            extracts.RESTATEMENT_ORDER,
            dated_by="p_date",
        )
        self.rejected_extracts = KeyedTable(
            spark, f"{output_dir}/rejected_extracts", ["extract_id"]
        )
        self.rejected_lines = KeyedTable(
            spark, f"{output_dir}/rejected_lines", _LINE_KEYS
        )

    def ingest(self, lines: DataFrame) -> LoadResult:
        """Upsert every parseable line into ``records`` as a typed row."""
        parsed = _parse(lines)
        return self._write(
            parsed,
            self.records,
            extracts.build_typed_records(parsed),
            extracts.rejected_lines(parsed),
        )

    def restate(self, lines: DataFrame) -> LoadResult:
        """Upsert into ``campaign_daily``, keeping the latest export for each key regardless of arrival order."""
        parsed = _parse(lines)
        latest_records = extracts.get_latest_records(
            extracts.build_typed_records(parsed)
        )
        rejected = extracts.rejected_lines(parsed).unionByName(
            extracts.find_lines_missing_keys(parsed)
        )
        return self._write(parsed, self.campaign_daily, latest_records, rejected)

    def _write(
        self,
        parsed: DataFrame,
        target: KeyedTable,
        records: DataFrame,
        rejected: DataFrame,
    ) -> LoadResult:
        updates = {
            target: records,
            self.rejected_lines: rejected,
            self.rejected_extracts: extracts.rejected_extracts(parsed),
        }
        upserted, quarantined, _ = run_concurrently(
            self._spark, lambda table: table.upsert(updates[table]), updates
        )
        return LoadResult(upserted, quarantined)


def _parse(lines: DataFrame) -> DataFrame:
    return materialize(
        extracts.parse_lines(
            extracts.validate_lines(check_schema("extract_lines", lines))
        )
    )

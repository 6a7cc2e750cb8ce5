"""Helpers for building small test inputs from plain Python values."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adswing.periods import Periods
from adswing.sources.schemas import SCHEMAS
from adswing.sources.tables import table_path

PERIODS = Periods.ending(date(2026, 7, 11), days=14)
PREV, CURR = PERIODS.prev_end, PERIODS.curr_end

Rows = Iterable[Sequence | Mapping]
PeriodValues = tuple[float | None, float | None]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(ddl: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(row) if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    for record in records:
        record.update(
            {
                name: Decimal(str(record[name]))
                for name in decimal_columns
                if record.get(name) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def table(spark: SparkSession, name: str, rows: Rows = ()) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def add_file(input_dir: Path | str, name: str, rows: Rows) -> None:
    """Write a new Parquet file to an input table's directory."""
    path = Path(table_path(str(input_dir), name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(input_dir: Path, rows: Mapping[str, Rows]) -> str:
    """Write every input table and return the directory path. Tables missing from ``rows`` are written empty."""
    for name in SCHEMAS:
        add_file(input_dir, name, rows.get(name, ()))
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as scalars if one column is specified. Nulls sort last."""
    rows = [
        tuple(row.values())
        for row in df.select(*(columns or df.columns)).toArrow().to_pylist()
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InputBuilder:
    """Builds input tables from (previous, current) metric pairs. A segment is a region of an Android app."""

    APP = 1

    def __init__(self, periods: Periods = PERIODS) -> None:
        self.days = (periods.prev_end, periods.curr_end)
        self.rows: dict[str, list] = defaultdict(list)
        self.rows["ios_region_daily"].append({"p_date": periods.curr_end})

    def segment(
        self,
        region: str | None,
        spend: PeriodValues,
        dnu: PeriodValues,
        campaigns: Sequence[str] = (),
        app: int = APP,
    ) -> None:
        self.rows["android_region_daily"] += [
            (app, region, *daily_values) for daily_values in zip(self.days, spend, dnu)
        ]
        self.rows["android_campaign_daily"] += [
            (app, region, self.days[0], name, 1, 1) for name in campaigns
        ]

    def core(
        self,
        campaign: str,
        event: str | None,
        exchange: str | None,
        *metrics: PeriodValues,
    ) -> None:
        """Add ``delivery_core`` rows. Metrics are spend, installs, impressions and clicks; trailing ones are optional."""
        self._facts(
            "delivery_core",
            ({"title": campaign, "payout_event": event}, exchange),
            metrics,
        )

    def creative(self, campaign: str, group: str, *metrics: PeriodValues) -> None:
        self._facts(
            "delivery_creative",
            ({"title": campaign}, {"group_title": group, "format": "video"}),
            metrics,
        )

    def publisher(
        self, campaign: str, bundle: str | None, *metrics: PeriodValues
    ) -> None:
        self._facts(
            "delivery_publisher",
            ({"title": campaign}, {"app_market_bundle": bundle}),
            metrics,
        )

    def market(self, region: str, *metrics: PeriodValues) -> None:
        for day, *measures in zip(self.days, *metrics):
            self.rows["market_daily"].append((day, region, "Android", False, *measures))

    def edit(
        self,
        edited_at: str,
        region: str,
        entity_type: str,
        name: str,
        *change: str | None,
        campaign: str = "",
    ) -> None:
        """Add an ``edit_history`` row. ``change`` is the field name, old value and new value."""
        edit_id = len(self.rows["edit_history"])
        edit = (
            edit_id,
            parse_utc(edited_at),
            region,
            "Android",
            self.APP,
            entity_type,
            name,
            campaign or name,
            *change,
        )
        self.rows["edit_history"].append(edit)

    def write(self, input_dir: Path) -> str:
        return write_tables(input_dir, self.rows)

    def _facts(
        self, table_name: str, dimensions: tuple, metrics: Sequence[PeriodValues]
    ) -> None:
        self.rows[table_name] += [
            (day, *dimensions, *measures) for day, *measures in zip(self.days, *metrics)
        ]

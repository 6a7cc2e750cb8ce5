"""Schema definitions and validation for the input tables.

Any column, struct or struct field may be null, and tables may contain duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StructType

# The daily spend and new-user columns in the iOS feeds. Despite the "avg" suffix, both are additive.
IOS_SPEND = "rebate_cost_daily_avg"
IOS_DNU = "bs_ios_dc_new_user_daily_avg"

_FEED_KEYS = "app_id bigint, region string, p_date date"
_ANDROID_MEASURES = "spend decimal(18,6), dnu bigint"
_IOS_MEASURES = f"{IOS_SPEND} decimal(18,6), {IOS_DNU} double"
_DELIVERY_MEASURES = (
    "gross_spend_usd decimal(18,6), installs bigint, impressions bigint, clicks bigint"
)

SCHEMAS = {
    "android_region_daily": f"{_FEED_KEYS}, {_ANDROID_MEASURES}",
    "ios_region_daily": f"{_FEED_KEYS}, {_IOS_MEASURES}",
    "android_campaign_daily": f"{_FEED_KEYS}, campaign_name string, {_ANDROID_MEASURES}",
    "ios_campaign_daily": f"{_FEED_KEYS}, campaign_name string, {_IOS_MEASURES}",
    "delivery_core": (
        "date_utc date, campaign struct<title: string, payout_event: string, kpi_actions: string>, "
        f"exchange string, {_DELIVERY_MEASURES}"
    ),
    "delivery_creative": (
        "date_utc date, campaign struct<title: string>, creative struct<id: string, title: string, "
        f"group_title: string, format: string, inventory_format: string>, {_DELIVERY_MEASURES}"
    ),
    "delivery_publisher": (
        "date_utc date, campaign struct<title: string>, "
        f"publisher struct<app_market_bundle: string>, {_DELIVERY_MEASURES}"
    ),
    "market_daily": (
        "p_date date, region string, os string, is_gaming boolean, spend decimal(18,6), "
        "installs bigint, impressions bigint"
    ),
    "edit_history": (
        "edit_id bigint, edited_at timestamp, region string, os string, app_id bigint, "
        "object_type string, object_name string, campaign_name string, field string, "
        "old_value string, new_value string"
    ),
    "creative_snapshot": (
        "snapshot_date date, campaign_name string, creative_id string, creative_group string, "
        "spend decimal(18,6), bi_dnu double, screenshot_url string, reviewed_theme string, "
        "duration_s int, aspect_ratio string, placement string"
    ),
    "extract_lines": "extract_id bigint, line_no int, exported_at timestamp, csv_line string",
}

REGION_FEEDS = ("android_region_daily", "ios_region_daily")
CAMPAIGN_FEEDS = ("android_campaign_daily", "ios_campaign_daily")
DELIVERY_FACTS = ("delivery_core", "delivery_creative", "delivery_publisher")
REPORT_INPUTS = (*REGION_FEEDS, *CAMPAIGN_FEEDS, *DELIVERY_FACTS)
WEEKLY_INPUTS = (*REPORT_INPUTS, "market_daily", "edit_history")

# The date column names used by the daily tables.
DATE_COLUMNS = ("p_date", "date_utc")

_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


class SchemaError(ValueError):
    """An input table or one of its declared columns is missing, or a column has an incompatible type."""


@cache
def declared_schema(name: str) -> StructType:
    """Parse a table's DDL in ``SCHEMAS`` into a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` if it has every declared column with a compatible type, otherwise raise ``SchemaError``.

    Narrower numeric types and extra columns or struct fields are allowed, and order is ignored.
    """
    check_columns(name, df.schema)
    return df


def check_columns(name: str, actual_schema: StructType) -> None:
    """Validate a ``StructType`` using the same rules as :func:`check_schema`."""
    if mismatches := list(
        _find_schema_mismatches(declared_schema(name), actual_schema)
    ):
        raise SchemaError(f"table {name}: " + "; ".join(mismatches))


def _find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in expected_schema:
        column = prefix + field.name
        expected = field.dataType
        if field.name not in actual_schema.names:
            yield f"column {column} is missing"
            continue
        actual = actual_schema[field.name].dataType
        if isinstance(expected, StructType) and isinstance(actual, StructType):
            yield from _find_schema_mismatches(expected, actual, f"{column}.")
        elif not _is_compatible_type(actual, expected):
            yield f"column {column} is {actual.simpleString()}, not {expected.simpleString()}"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    return actual == expected or actual.simpleString() in _NARROWER_TYPES.get(
        expected.simpleString(), ()
    )

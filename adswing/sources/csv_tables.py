"""Lossless CSV export and import of tables.

Files are UTF-8, start with a header and follow RFC 4180 quoting. Null is an unquoted empty field, and the empty string
is a quoted empty field. No sentinel string represents null, and whitespace is never trimmed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from adswing.functions import csv
from adswing.functions.expressions import first_matching_label, literal
from adswing.relational.broadcasts import measured
from adswing.relational.frames import derive, look_up, project
from adswing.session import materialize
from adswing.sources.csv_files import MAX_RECORD_LINES, read_records

# By default, Spark escapes quotes with backslashes, trims strings and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class MalformedCsvError(ValueError):
    """A CSV file contains a record that can't be parsed correctly."""


class CsvLoadResult(NamedTuple):
    """The typed ``rows`` of a CSV load, and the ``rejected`` records with their path, line number and reason."""

    rows: DataFrame
    rejected: DataFrame

    def complete(self) -> DataFrame:
        """Return the rows, or raise ``MalformedCsvError`` if any record was rejected."""
        if (
            rejection := self.rejected.select("path", "line_no", "reason")
            .orderBy("path", "line_no")
            .first()
        ):
            raise MalformedCsvError(
                f"{rejection.path}, line {rejection.line_no}: {rejection.reason}"
            )
        return self.rows


def write_csv(df: DataFrame, folder: str) -> None:
    """Write string, numeric, boolean, date and timestamp columns to a new folder, one CSV file per partition."""
    if len(df.columns) < 2:
        raise ValueError(
            "a single column can't be exchanged, since its nulls would be blank lines"
        )
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(folder)


def load_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_lines: int = MAX_RECORD_LINES,
) -> CsvLoadResult:
    """Load a folder of CSV files, written by :func:`write_csv` or another tool, using ``schema``.

    Columns are resolved from each file's header, and extra columns are ignored. Lines may end in LF or CRLF, and blank
    lines between records are skipped. If a header is missing a column, the entire file is rejected.
    """
    records_df = read_records(spark, folder, max_lines).filter("record != ''")
    is_parsable = f"whole AND {csv.is_well_quoted('record')}"
    fields_expr = f"transform({csv.split_raw_fields('record')}, field -> {csv.unquote_field('field', keep_quoted_empty=True)})"
    parsed_df = project(
        records_df,
        ["path", "line_no", "record"],
        fields=f"IF({is_parsable}, {fields_expr}, NULL)",
    )

    position_exprs = {
        f"at{i}": f"int(array_position(fields, {literal(name)}))"
        for i, name in enumerate(schema.names)
    }
    headers_df = project(
        parsed_df.filter("line_no = 1"),
        ["path"],
        width="size(fields)",
        **position_exprs,
    )
    headers_df = measured(
        headers_df.filter(
            " AND ".join(f"{position_col} > 0" for position_col in position_exprs)
        )
    )
    body_df = look_up(parsed_df, headers_df, ["path"], "left").filter(
        "line_no > 1 OR width IS NULL"
    )

    raw_exprs = [f"get(fields, {position_col} - 1)" for position_col in position_exprs]
    cast_exprs = {
        f"value{i}": _build_cast_expr(raw_expr, field)
        for i, (raw_expr, field) in enumerate(zip(raw_exprs, schema))
    }
    rejection_rules = {
        "bad_header": "width IS NULL",
        "bad_quoting": "fields IS NULL",
        "bad_width": "size(fields) != width",
    }
    for name, raw_expr, cast_expr in zip(schema.names, raw_exprs, cast_exprs.values()):
        rejection_rules[f"bad_value: {name}"] = (
            f"{raw_expr} != '' AND {cast_expr} IS NULL"
        )
    validated_df = derive(
        derive(body_df, reason=first_matching_label(rejection_rules)),
        record="IF(reason IS NULL, NULL, record)",
    )
    # Materialize before filtering, since predicate pushdown would make Spark parse each record again.
    validated_df = materialize(
        project(validated_df, ["path", "line_no", "record", "reason"], **cast_exprs)
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").drop(*cast_exprs)
    return CsvLoadResult(
        validated_df.filter("reason IS NULL").select(*cast_exprs).toDF(*schema.names),
        rejected_df,
    )


def _build_cast_expr(expr: str, field: StructField) -> str:
    return (
        expr
        if isinstance(field.dataType, StringType)
        else f"try_cast({expr} AS {field.dataType.simpleString()})"
    )

"""Validate and parse campaign CSV extracts stored as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions import csv
from adswing.functions.expressions import first_matching_label, literal
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.ranking import pick

LINEAGE_COLUMNS = ("extract_id", "line_no", "exported_at")
RECORD_KEY = ("p_date", *SEGMENT, "campaign_name")
EXTRACT_COLUMNS = (*RECORD_KEY, *FEED_MEASURES)
# Deduplication order: for each key, the record that sorts last by these columns supersedes the others.
RESTATEMENT_ORDER = ("exported_at", "extract_id", "line_no")

_LINE_COLUMNS = (*LINEAGE_COLUMNS, "csv_line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add a rejection ``reason``, which is null for valid lines.

    An entire extract is rejected unless it starts with the expected header, since its column order
    is otherwise unknown. Headers and empty lines are dropped from accepted extracts.
    """
    header = literal(",".join(EXTRACT_COLUMNS))
    valid_extracts = aggregate(
        lines.filter(f"line_no = 1 AND csv_line = {header}"),
        ["extract_id"],
        headed="true",
    )
    joined = look_up(
        lines.select(*_LINE_COLUMNS).distinct(), valid_extracts, ["extract_id"], "left"
    )
    reasons = {
        "bad_header": "headed IS NULL",
        "bad_quoting": f"NOT {csv.is_well_quoted('csv_line')}",
    }
    content_lines = joined.filter("headed IS NULL OR (line_no > 1 AND csv_line != '')")
    return project(content_lines, _LINE_COLUMNS, reason=first_matching_label(reasons))


def parse_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns, using null for missing or malformed fields.

    Materialize the result before filtering it, or predicate pushdown will parse each line again.
    """
    tokenized = derive(
        validated_lines,
        raw=f"IF(reason IS NULL, {csv.split_raw_fields('csv_line')}, NULL)",
    )
    field_exprs = {
        name: csv.unquote_field(f"get(raw, {index})")
        for index, name in enumerate(EXTRACT_COLUMNS)
    }
    return derive(
        project(tokenized, validated_lines.columns, **field_exprs),
        p_date=csv.parse_date("p_date"),
        **{measure: csv.parse_number(measure) for measure in FEED_MEASURES},
    )


def build_typed_records(parsed_lines: DataFrame, default: float = 0.0) -> DataFrame:
    """Return valid lines as typed records. ``defaulted`` counts the null measures filled with ``default``."""
    return project(
        parsed_lines.filter("reason IS NULL"),
        [*LINEAGE_COLUMNS, *RECORD_KEY],
        **{measure: f"coalesce({measure}, {default}D)" for measure in FEED_MEASURES},
        defaulted=" + ".join(f"int({measure} IS NULL)" for measure in FEED_MEASURES),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per day, segment and campaign, dropping records with a null key column."""
    valid_records = records.dropna(subset=RECORD_KEY).select(
        *EXTRACT_COLUMNS, *RESTATEMENT_ORDER
    )
    return pick(valid_records, RECORD_KEY, f"({', '.join(RESTATEMENT_ORDER)})")


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_lines.filter("reason IS NOT NULL").select(*_LINE_COLUMNS, "reason")


def find_lines_missing_keys(parsed_lines: DataFrame) -> DataFrame:
    """Return valid lines with null key columns, listing those columns in ``reason``."""
    missing_keys_expr = ", ".join(
        f"IF({key} IS NULL, {literal(key)}, NULL)" for key in RECORD_KEY
    )
    incomplete = parsed_lines.filter("reason IS NULL").filter(
        " OR ".join(f"{key} IS NULL" for key in RECORD_KEY)
    )
    return project(
        incomplete,
        _LINE_COLUMNS,
        reason=f"'incomplete_key: ' || concat_ws(', ', {missing_keys_expr})",
    )


def rejected_extracts(parsed_lines: DataFrame) -> DataFrame:
    """Return the extracts rejected for an invalid header, with their first line and line count."""
    return aggregate(
        parsed_lines.filter("reason = 'bad_header'"),
        ["extract_id", "reason"],
        first_line="max(IF(line_no = 1, csv_line, NULL))",
        lines="count(*)",
    )

"""Tests for CSV extract ingestion. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date

import pytest

from adswing.operators import extracts
from adswing.plans.extracts import ExtractTables
from adswing.sources.csv_files import read_extract_folder
from tests.builders import configured, table, parse_utc, values

HEADER = ",".join(extracts.EXTRACT_COLUMNS)
KEY = "2026-07-01,US,iOS,1"


def make_extract_df(spark, extract_id, exported_at, *lines):
    rows = [
        (extract_id, line_no, parse_utc(exported_at), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, "extract_lines", rows)


def parse(spark, lines, *columns):
    validated_df = extracts.validate_lines(
        make_extract_df(spark, 1, "2026-07-02", HEADER, *lines)
    )
    records_df = extracts.build_typed_records(extracts.parse_lines(validated_df))
    return [row[1:] for row in values(records_df, "line_no", *columns)]


def test_parses_only_plain_finite_numbers(spark):
    valid = {
        "12": 12,
        " -17.5 ": -17.5,
        "1.25e2": 125,
        "+.5": 0.5,
        "5.": 5,
        '"7"': 7,
        "1e-999": 0,
    }
    invalid = [
        "",
        "NULL",
        "nan",
        "Infinity",
        "1e999",
        "$12",
        '"1,204.50"',
        "1d",
        "0x1p3",
        "1 2",
        "\t3",
        "١",
        ".",
    ]
    actual = parse(
        spark,
        [f"{KEY},c,{text},1" for text in [*valid, *invalid]],
        "spend",
        "defaulted",
    )
    assert actual == [(number, 0) for number in valid.values()] + [(0, 1)] * len(
        invalid
    )


def test_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2026-02-29",
        "2026-7-1",
        "2026-07-01T00:00",
        " 2026-07-01",
        "0000-01-01",
    ]
    assert parse(spark, texts, "p_date") == [(date(2024, 2, 29),)] + [(None,)] * 5


def test_keeps_lines_with_missing_or_extra_fields(spark):
    actual = parse(
        spark,
        ["2026-07-01,NA", f"{KEY},NULL,1,2,surplus"],
        "region",
        "campaign_name",
        "dnu",
        "defaulted",
    )
    assert actual == [("NA", None, 0, 2), ("US", "NULL", 2, 0)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_campaign_names_round_trip_through_csv(spark, quoting):
    rng = random.Random(4)
    names = [
        "".join(rng.choices('", \\#a夏🚀', k=rng.randint(1, 9))) for _ in range(500)
    ] + ['a,"' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [*KEY.split(","), name, 1, 2] for name in names
    )
    assert parse(spark, buffer.getvalue().splitlines(), "campaign_name", "dnu") == [
        (name, 2) for name in names
    ]


def test_ingest_quarantines_malformed_input_idempotently(spark, tmp_path):
    malformed_df = make_extract_df(
        spark,
        1,
        "2026-07-02",
        HEADER,
        f"{KEY},c,1,1",
        "",
        f'{KEY},"cut',
        f'{KEY},a"b,1,1',
    )
    bad_header_df = make_extract_df(spark, 2, "2026-07-02", f"{KEY},c,1,1", HEADER)
    tables = ExtractTables(spark, str(tmp_path))
    for _ in range(2):
        tables.ingest(malformed_df.union(malformed_df).union(bad_header_df))

    assert values(tables.records.read(), "extract_id", "line_no") == [(1, 2)]
    assert values(tables.rejected_extracts.read()) == [
        (2, "bad_header", f"{KEY},c,1,1", 2)
    ]
    assert values(tables.rejected_lines.read(), "extract_id", "line_no", "reason") == [
        (1, 4, "bad_quoting"),
        (1, 5, "bad_quoting"),
        (2, 1, "bad_header"),
        (2, 2, "bad_header"),
    ]


def test_older_export_does_not_overwrite_newer_export(spark, tmp_path):
    older_df = make_extract_df(
        spark,
        9,
        "2026-07-02",
        HEADER,
        f"{KEY},restated,1,1",
        f"{KEY},kept,2,2",
        f"{KEY},,3,3",
    )
    newer_df = make_extract_df(
        spark, 5, "2026-07-03", HEADER, f"{KEY},restated,7,7", f"{KEY},restated,n/a,8"
    )
    tables = ExtractTables(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        tables.restate(batch_df)

    actual = values(
        tables.campaign_daily.read(), "campaign_name", "spend", "dnu", "extract_id"
    )
    assert actual == [("kept", 2, 2, 9), ("restated", 0, 8, 5)]
    assert values(tables.rejected_lines.read(), "line_no", "reason") == [
        (4, "incomplete_key: campaign_name")
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    long_file_lines = [
        HEADER,
        *(f"{KEY},c{i},1,1" if i % 7 else "" for i in range(2, 400)),
    ]
    (tmp_path / "long.csv").write_bytes(
        "".join(f"{line}\r\n" for line in long_file_lines).encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / "notes.txt").write_text("not an extract")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_extract_folder(spark, str(tmp_path))

    lines_by_extract = {}
    for extract_id, line_no, text in values(
        lines_df, "extract_id", "line_no", "csv_line"
    ):
        lines_by_extract.setdefault(extract_id, []).append((line_no, text))
    assert sorted(lines_by_extract.values()) == [
        [(1, "first"), (2, "second")],
        list(enumerate(long_file_lines, start=1)),
    ]
    assert set(values(read_extract_folder(spark, str(tmp_path)), "extract_id")) == set(
        lines_by_extract
    )

"""Test multiline CSV parsing against Python's ``csv`` reader and through write/read round trips.

All names and malformed files are synthetic test data.
"""

from __future__ import annotations

import csv
import gzip
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from adswing import cli
from adswing.plans.extracts import ExtractTables
from adswing.sources.csv_files import read_extract_folder, read_records
from adswing.sources.csv_tables import MalformedCsvError, load_csv, write_csv
from tests.builders import configured, make_df, parse_utc, values

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "\x00",
    "#",
    "NULL",
    "007",
    "é🙂",
    "a name,1",
]


@pytest.fixture(autouse=True)
def small_splits(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def generate_edge_case_names(seed, count):
    """Generate names with CSV special characters, some long enough to span entire input splits."""
    rng = random.Random(seed)
    names = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(count)
    ]
    return [*CSV_FRAGMENTS, *names[::2], "no quotes\n" * 300, *names[1::2], '"\n' * 600]


def parse_csv(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def test_records_match_sequential_reader_with_unbalanced_quotes(spark, tmp_path):
    rng = random.Random(37)
    text = (
        "".join(rng.choices(['"', '"', ",", ",", "\n", "\r\n", "a", "é"], k=12_000))
        + 'a",end\n'
    )
    (tmp_path / "noise.csv").write_bytes(text.encode())
    records = values(read_records(spark, str(tmp_path)), "line_no", "record")

    reader = csv.reader(io.StringIO(text, newline=""))
    expected = []
    while (line_no := reader.line_num + 1) and (
        fields := next(reader, None)
    ) is not None:
        expected.append((line_no, fields))
    assert [
        (line_no, *parse_csv(f"{record}\n")) for line_no, record in records
    ] == expected


def test_ingests_extracts_with_multiline_names_across_splits(spark, tmp_path):
    names = [name for name in generate_edge_case_names(38, 150) if name]
    with open(tmp_path / "extract.csv", "w", encoding="utf-8-sig", newline="") as file:
        header = ["p_date", "region", "os", "app_id", "campaign_name", "spend", "dnu"]
        csv.writer(file).writerows(
            [header, *(["2026-07-01", "US", "iOS", 1, name, 1, 2] for name in names)]
        )
        file.write('2026-07-01,US,iOS,1,"cut off\r\n2026-07-01,US,iOS,1,last,1,2\r\n')

    result = ExtractTables(spark, str(tmp_path / "out")).ingest(
        read_extract_folder(spark, str(tmp_path), multiline=True)
    )
    assert [
        row[1:] for row in values(result.stored, "line_no", "campaign_name", "dnu")
    ] == [(name, 2) for name in (*names, "last")]
    assert values(result.rejected, "reason") == ["bad_quoting"]


@pytest.mark.parametrize(("count", "files"), [(200, 1), (200, 5), (0, 1)])
def test_round_trip_is_lossless(spark, tmp_path, count, files):
    other_fields = [
        (None, None, None, None, None, None),
        (
            "",
            0.1 + 0.2,
            -(2**63),
            -1.000001,
            date(2026, 7, 1),
            parse_utc("2026-07-01 23:59:59.999999"),
        ),
        (" x ", -math.inf, 0, 0, date(1999, 12, 31), parse_utc("1970-01-01")),
    ]
    names = [None, *generate_edge_case_names(39, count)] if count else []
    schema = '`a name` string, `b,"c` string, real double, whole long, exact decimal(18,6), day date, at timestamp'
    source_df = make_df(
        spark,
        schema,
        [(name, *other_fields[i % 3]) for i, name in enumerate(names)] * 2,
    )
    write_csv(source_df.repartition(files), str(tmp_path / "out"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        loaded_df = load_csv(spark, str(tmp_path / "out"), source_df.schema).complete()
    assert (loaded_df.dtypes, values(loaded_df)) == (
        source_df.dtypes,
        values(source_df),
    )


def test_loads_external_files_by_header_and_rejects_malformed_records(spark, tmp_path):
    files = {
        "quoted.csv": '"n","extra","name"\r\n"1","x","two\r\nlines"\r\n\r\n"",,""',
        "damaged.csv": 'name,n\nshort\nbad,1.5\nmid"dle,3\nfine,4\n"open,5\n'
        + "swallowed,6\n" * 4,
        "headless.CSV": "a,1\n",
        "empty.csv": "",
        "notes.txt": "not a table",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'name,n\n"a\nb",7\n'))

    result = load_csv(
        spark, str(tmp_path), StructType.fromDDL("name string, n long"), max_lines=3
    )
    assert values(result.rows) == [
        ("", None),
        ("a\nb", 7),
        ("fine", 4),
        ("two\r\nlines", 1),
    ]
    assert values(result.rejected, "line_no", "reason") == [
        *((1, "bad_header"), (2, "bad_width"), (3, "bad_value: n")),
        *((line_no, "bad_quoting") for line_no in (4, 6, 9)),
    ]
    with pytest.raises(MalformedCsvError, match="damaged.csv, line 2: bad_width"):
        result.complete()


def test_cli_imports_directory_only_if_all_records_are_valid(spark, tmp_path, capsys):
    def run_import(output_name):
        path_args = [
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / output_name),
        ]
        return cli.main(["import-csv", *path_args, "--columns", "name string, n int"])

    (tmp_path / "in").mkdir()
    assert run_import("nothing") == 0
    assert spark.read.parquet(str(tmp_path / "nothing")).count() == 0
    (tmp_path / "in" / "a.csv").write_text("name,n\na,many\n")
    assert run_import("refused") == cli.EXIT_BAD_DATA
    assert "line 2" in capsys.readouterr().err and not (tmp_path / "refused").exists()

"""Tests for schema validation, the commit log, ReportStore and KeyedTable."""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from adswing import Periods
from adswing.queries.segments import flagged_segments
from adswing.sources.commits import CommitLog, ConcurrentWriteError
from adswing.sources.footers import find_missing_column
from adswing.sources.keyed import KeyedTable
from adswing.sources.reports import ReportStore
from adswing.sources.schemas import (
    IOS_SPEND,
    SCHEMAS,
    SchemaError,
    check_schema,
    declared_schema,
)
from adswing.sources.tables import (
    NewFileValidator,
    TableFolder,
    read_stream,
    table_path,
)
from adswing.streaming.weekly_flags import WeeklyFlags
from tests.builders import add_file, make_arrow_table, make_df, values

WEEK, NEXT_WEEK = (Periods.ending(date(2026, 7, day), days=7) for day in (4, 11))


def make_numbers_df(spark, *numbers):
    return make_df(spark, "n int", [(number,) for number in numbers])


def make_pairs_df(spark, **pairs):
    return make_df(spark, "name string, n int", pairs.items())


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "'a' AS name", "int(raise_error('lost ' || id)) AS n"
    )


def test_schema_error_reports_table_and_all_invalid_columns(spark):
    ddl = (
        SCHEMAS["delivery_core"]
        .replace("kpi_actions", "kpi")
        .replace("installs bigint", "installs string")
    )
    with pytest.raises(SchemaError) as exc_info:
        check_schema("delivery_core", make_df(spark, ddl, []))
    assert str(exc_info.value) == (
        "table delivery_core: column campaign.kpi_actions is missing; column installs is string, not bigint"
    )


def test_renamed_column_fails_batch_and_streaming_queries(spark, tmp_path):
    add_file(tmp_path, "android_region_daily", [])
    drifted_ddl = SCHEMAS["ios_region_daily"].replace(IOS_SPEND, "cost")
    make_df(spark, drifted_ddl, []).write.parquet(
        table_path(str(tmp_path), "ios_region_daily")
    )
    job = WeeklyFlags(spark, str(tmp_path / "out"))
    for start_query in (partial(flagged_segments, spark), job.start):
        with pytest.raises(
            SchemaError, match=f"ios_region_daily: column {IOS_SPEND} is missing"
        ):
            start_query(str(tmp_path))


@pytest.mark.parametrize(
    "written_at", [1_000, 2_002, 3_000], ids=["oldest", "middle", "newest"]
)
def test_detects_column_missing_from_some_files(spark, tmp_path, written_at):
    def write_partition(day, spend_col, mtime):
        partition_dir = tmp_path / "ios_region_daily.parquet" / f"p_date=2026-07-0{day}"
        ddl = (
            SCHEMAS["ios_region_daily"]
            .replace("p_date date, ", "")
            .replace(IOS_SPEND, spend_col)
        )
        make_df(spark, ddl, [(1, "US", None, 1.0)]).coalesce(1).write.parquet(
            str(partition_dir)
        )
        for file in partition_dir.iterdir():
            os.utime(file, (mtime, mtime))

    write_partition(1, IOS_SPEND, 2_000)
    write_partition(3, IOS_SPEND, 2_003)
    assert TableFolder(spark, str(tmp_path))["ios_region_daily"].count() == 2

    write_partition(2, "cost", written_at)
    for open_table in (
        TableFolder(spark, str(tmp_path)).__getitem__,
        partial(read_stream, spark, str(tmp_path)),
    ):
        with pytest.raises(
            SchemaError, match=f"column {IOS_SPEND} is missing .*2026-07-02"
        ):
            open_table("ios_region_daily")


def test_new_file_validator_skips_old_files(spark, tmp_path):
    table_dir = tmp_path / "market_daily.parquet"
    table_dir.mkdir()
    validator = NewFileValidator(spark, str(tmp_path), "market_daily")
    validator()

    renamed_df = make_df(
        spark,
        SCHEMAS["market_daily"].replace("installs", "downloads"),
        [(WEEK.curr_end, "US")],
    )
    renamed_df.coalesce(1).write.mode("append").parquet(str(table_dir))
    with pytest.raises(
        SchemaError, match="table market_daily: column installs is missing"
    ):
        validator()
    for file in table_dir.iterdir():
        os.utime(file, (1_000, 1_000))
    validator()


def test_validates_only_partitions_in_periods_without_collecting_file_names(
    spark, tmp_path, monkeypatch
):
    for day, field in (
        ("01-01", "goals"),
        ("07-01", "kpi_actions"),
        ("07-06", "kpis"),
        ("07-07", "kpi_actions"),
    ):
        ddl = (
            SCHEMAS["delivery_core"]
            .replace("date_utc date, ", "")
            .replace("kpi_actions", field)
        )
        partition_dir = (
            f"{table_path(str(tmp_path), 'delivery_core')}/date_utc=2026-{day}"
        )
        make_df(spark, ddl, [({"title": "c"}, None, None, 1), ()]).coalesce(
            1
        ).write.parquet(partition_dir)
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", None)

    assert TableFolder(spark, str(tmp_path), WEEK)["delivery_core"].count() == 8
    with pytest.raises(
        SchemaError,
        match="column campaign.kpi_actions is missing in .*2026-07-06.*parquet$",
    ):
        TableFolder(spark, str(tmp_path), NEXT_WEEK)["delivery_core"]


def test_rejects_wrong_type_or_empty_directory_and_upcasts_narrower_types(
    spark, tmp_path
):
    data_dir = tmp_path / "odd name%20"
    rows = [(WEEK.curr_end, "US", "iOS", False, 1.5, 2, 3)]
    (data_dir / "market_daily.parquet").mkdir(parents=True)
    with pytest.raises(SchemaError, match="can't be opened"):
        TableFolder(spark, str(data_dir))["market_daily"]

    def write_parquet(path, data_type):
        ddl = (
            SCHEMAS["market_daily"]
            .replace("bigint", data_type)
            .replace("(18,6)", "(9,2)")
        )
        pq.write_table(make_arrow_table(ddl, rows), path)

    for base_dir, file in (
        (data_dir, "market_daily.parquet/a.parquet"),
        (tmp_path, "market_daily.parquet"),
    ):
        write_parquet(base_dir / file, "double")
        with pytest.raises(SchemaError, match="installs is double"):
            TableFolder(spark, str(base_dir))["market_daily"]
        write_parquet(base_dir / file, "int")
        assert values(TableFolder(spark, str(base_dir))["market_daily"]) == rows


def test_find_missing_column_reads_only_parquet_footers(spark, tmp_path):
    for _ in range(2):
        add_file(
            tmp_path, "market_daily", [(WEEK.curr_end, "US", "iOS", False, 1, 2, 3), ()]
        )
    for file in (tmp_path / "market_daily.parquet").iterdir():
        content = file.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        # Zero out the data pages so that any attempt to read them fails.
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
    df = spark.read.schema(SCHEMAS["market_daily"]).parquet(
        table_path(str(tmp_path), "market_daily")
    )
    assert find_missing_column(df, f"p_date = '{WEEK.curr_end}'") is None


def test_table_folder_conforms_tables_to_declared_schema(spark, tmp_path):
    ddl = "loaded_at timestamp, " + SCHEMAS["delivery_publisher"].replace(
        "bigint", "int"
    )
    make_df(spark, ddl, []).write.parquet(
        table_path(str(tmp_path), "delivery_publisher")
    )
    assert TableFolder(spark, str(tmp_path))[
        "delivery_publisher"
    ].schema == declared_schema("delivery_publisher")


def test_accepts_extra_columns_and_nested_fields(spark):
    ddl = "loaded_at timestamp, " + SCHEMAS["delivery_publisher"].replace(
        "<title", "<id: bigint, title"
    )
    check_schema("delivery_publisher", make_df(spark, ddl, []))


def test_accepts_narrower_and_rejects_wider_numeric_types(spark):
    narrower_ddl = (
        SCHEMAS["market_daily"].replace("bigint", "int").replace("(18,6)", "(14,2)")
    )
    check_schema("market_daily", make_df(spark, narrower_ddl, []))
    with pytest.raises(SchemaError, match=r"spend is decimal\(15,2\)"):
        check_schema(
            "market_daily", make_df(spark, narrower_ddl.replace("(14,2)", "(15,2)"), [])
        )


def test_commit_log_returns_latest_record_and_rejects_duplicate_number(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() is None
    for number in range(1, 10):
        log.append({"text": "é"})
        assert log.latest() == {"text": "é", "number": number}
    with pytest.raises(ConcurrentWriteError):
        log.append({"text": "late"}, number=9)
    assert log.latest()["text"] == "é"


def test_rerun_fully_overwrites_only_its_own_period(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), "report")
    store.publish(
        WEEK,
        {"a": make_numbers_df(spark, 1), "b": make_numbers_df(spark, 2)},
        datetime(2026, 7, 6, 9),
    )
    superseded_run = store.publish(
        NEXT_WEEK, {"a": make_numbers_df(spark, 3), "b": make_numbers_df(spark, 4)}
    )
    store.publish(
        NEXT_WEEK,
        {"a": make_numbers_df(spark, 5), "b": make_numbers_df(spark)},
        datetime(2026, 7, 14, 9),
    )

    assert values(store.read("a"), "n", "prev_start", "curr_end", "generated") == [
        (1, WEEK.prev_start, WEEK.curr_end, "2026-07-06 09:00"),
        (5, NEXT_WEEK.prev_start, NEXT_WEEK.curr_end, "2026-07-14 09:00"),
    ]
    assert values(store.read("b"), "n") == [2]
    assert store.obsolete_folders() == [superseded_run.folder]


def test_failed_rerun_preserves_previous_run(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), "report")
    store.publish(WEEK, {"a": make_numbers_df(spark, 1)})
    for periods in (WEEK, NEXT_WEEK):
        with pytest.raises(Exception, match="lost 0"):
            store.publish(
                periods, {"a": make_numbers_df(spark, 2), "b": make_failing_df(spark)}
            )
    assert values(store.read("a"), "n") == [1]
    assert store.find(NEXT_WEEK) is None


def test_reading_unwritten_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError):
        ReportStore(spark, str(tmp_path), "report").read("flags")
    with pytest.raises(LookupError):
        KeyedTable(spark, str(tmp_path), ["name"]).read()


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["name"], max_parts=2), {}
    batches = [
        ({"a": 1, "b": 2, None: 3}, []),
        ({"b": None}, ["a", "b"]),
        ({}, [None, "x"]),
        ({"a": 4}, []),
    ]
    for rows, deleted_keys in batches:
        deletes_df = make_df(spark, "name string", [(name,) for name in deleted_keys])
        written_df = table.upsert(
            make_df(spark, "name string, n int", rows.items()), withdraw=deletes_df
        )
        expected = {
            name: n for name, n in expected.items() if name not in deleted_keys
        } | rows
        assert dict(values(written_df)) == rows
        assert dict(values(table.read())) == expected
    assert len(table.obsolete_folders()) == 3


def test_compaction_does_not_rewrite_other_week_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["day"], max_parts=2, dated_by="day")
    unchanged_day = WEEK.curr_end
    updated_day = NEXT_WEEK.curr_start
    table.upsert(
        make_df(spark, "day date, n int", [(unchanged_day, 0), (updated_day, 0)])
    )
    [unchanged_file] = set(table.read().inputFiles()) - set(
        table.read(since=updated_day).inputFiles()
    )
    for version in (1, 2):
        table.upsert(make_df(spark, "day date, n int", [(updated_day, version)]))

    assert values(table.read()) == [(unchanged_day, 0), (updated_day, 2)]
    assert values(table.read(since=NEXT_WEEK.curr_end)) == [(updated_day, 2)]
    assert (
        unchanged_file in table.read().inputFiles()
        and len(table.read().inputFiles()) == 2
    )
    assert [
        folder.endswith(str(updated_day)) for folder in table.obsolete_folders()
    ] == [True] * 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.upsert(make_pairs_df(spark, a=1), note={"step": 1})
    with pytest.raises(Exception, match="lost 0"):
        table.upsert(make_failing_df(spark), note={"step": 2})
    assert (values(table.read()), table.note()) == ([("a", 1)], {"step": 1})

"""Tests for the streaming jobs, restarting them after each batch of new input files."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adswing import Rules
from adswing.plans.attribution import Attribution
from adswing.queries.definitions import get_query_sql
from adswing.sources.keyed import KeyedTable
from adswing.sources.schemas import SCHEMAS, check_schema
from adswing.sources.tables import TableFolder
from adswing.streaming.bundle_totals import BundleTotals
from adswing.streaming.edit_state import EditState
from adswing.streaming.media_drilldown import MediaDrilldown
from adswing.streaming.runner import TriggerConfig
from adswing.streaming.weekly_flags import WeeklyFlags
from tests.builders import (
    CURR,
    PERIODS,
    InputBuilder,
    add_file,
    make_arrow_table,
    parse_utc,
    values,
)
from tests.sql_check import assert_matches_sql


def process_available_files(job, input_dir, trigger=TriggerConfig()):
    job.start(str(input_dir), trigger).awaitTermination()
    return job.read()


def crash_after_first_upsert(job, input_dir, monkeypatch):
    """Fail a micro-batch after its first upsert so that it is replayed on restart."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        process_available_files(job, input_dir)


def test_bundle_totals_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    def make_fact_row(day, spend):
        return (date(2026, 7, day), {"title": "c"}, None, spend, 1)

    job = BundleTotals(spark, str(tmp_path / "out"))
    add_file(
        tmp_path,
        "delivery_publisher",
        [
            make_fact_row(11, 10),
            make_fact_row(11, 10),
            make_fact_row(12, 1),
            (None, {"title": "c"}),
        ],
    )
    crash_after_first_upsert(job, tmp_path, monkeypatch)
    add_file(tmp_path, "delivery_publisher", [make_fact_row(5, -2.5)])

    assert values(process_available_files(job, tmp_path)) == [
        (date(2026, 7, 5), "c", "(unknown)", 3, 17.5, 3, 0, 0),
        (date(2026, 7, 12), "c", "(unknown)", 1, 1.0, 1, 0, 0),
    ]


def test_running_stream_fails_on_missing_column_and_processes_fixed_file_once(
    spark, tmp_path
):
    fact_row = (CURR, {"title": "c"}, None, 10)

    def write_late_file(ddl):
        pq.write_table(make_arrow_table(ddl, [fact_row]), tmp_path / "upload")
        (tmp_path / "upload").replace(
            tmp_path / "delivery_publisher.parquet" / "late.parquet"
        )

    job = BundleTotals(spark, str(tmp_path / "out"))
    add_file(tmp_path, "delivery_publisher", [fact_row])
    query = job.start(str(tmp_path), TriggerConfig(every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_late_file(
            SCHEMAS["delivery_publisher"].replace("gross_spend_usd", "cost")
        )
        with pytest.raises(
            StreamingQueryException,
            match="column gross_spend_usd is missing in .*late.parquet",
        ):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert values(job.read(), "fact_rows", "spend") == [(1, 10)]

    write_late_file(SCHEMAS["delivery_publisher"])
    assert values(process_available_files(job, tmp_path), "fact_rows", "spend") == [
        (2, 20)
    ]


def test_drilldown_from_weekly_totals_matches_drilldown_from_daily_rows(
    spark, awkward_dir, tmp_path
):
    job = BundleTotals(spark, str(tmp_path))
    process_available_files(job, awkward_dir)
    weekly_df = check_schema("delivery_publisher", job.as_facts())
    run = Attribution(
        {**TableFolder(spark, awkward_dir), "delivery_publisher": weekly_df}, PERIODS
    )
    assert_matches_sql(run.details.toArrow(), awkward_dir, get_query_sql("all_details"))


def test_stream_uses_rocksdb_state_store_in_default_session(spark, tmp_path):
    add_file(tmp_path, "delivery_publisher", [(CURR, {"title": "c"})])
    query = BundleTotals(spark.newSession(), str(tmp_path / "out")).start(str(tmp_path))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_edit_state_deduplicates_and_orders_late_edits_by_event_time(spark, tmp_path):
    def make_edit(edit_id, day, old, new):
        return (
            edit_id,
            parse_utc(f"2026-07-0{day}"),
            None,
            "iOS",
            1,
            "campaign",
            "c",
            "c",
            "budget",
            old,
            new,
        )

    job = EditState(spark, str(tmp_path / "out"))
    add_file(
        tmp_path,
        "edit_history",
        [make_edit(5, 2, "20", "30"), make_edit(5, 2, "20", "30")],
    )
    add_file(tmp_path, "edit_history", [make_edit(6, 2, "30", None)])
    process_available_files(job, tmp_path, TriggerConfig(files_per_batch=1))
    add_file(
        tmp_path,
        "edit_history",
        [make_edit(9, 1, "10", "20"), make_edit(5, 2, "20", "30"), {"edit_id": 7}],
    )

    state_df = process_available_files(job, tmp_path)
    assert values(
        state_df, "edits", "initial_value", "current_value", "last_edit_id"
    ) == [(3, "10", None, 6)]


def test_weekly_flags_wait_for_both_feeds_and_are_updated_or_retracted_by_late_data(
    spark, tmp_path, monkeypatch
):
    def append_rows(feed, *rows):
        add_file(tmp_path, f"{feed}_region_daily", rows)

    def process_and_collect_flags():
        return values(
            process_available_files(job, tmp_path), "run_date", "region", "dnu_chg_pct"
        )

    job = WeeklyFlags(spark, str(tmp_path / "out"))
    week1_end = date(2026, 6, 27)
    week2_end = date(2026, 7, 4)
    week3_end = date(2026, 7, 11)
    append_rows(
        "android",
        (1, "US", week1_end, 100, 100),
        (1, "US", week2_end, 100, 50),
        (1, "US", week3_end, 100, 50),
    )
    append_rows("android", (1, None, week2_end, 100, 10), (1, None, week3_end, 100, 20))
    append_rows("ios")
    assert process_and_collect_flags() == []

    append_rows("ios", {"p_date": date(2026, 7, 10)})
    assert process_and_collect_flags() == [(date(2026, 7, 6), "US", -50.0)]

    # The late row cancels its own week's DNU change and creates one in the next week, emitted in the same batch.
    append_rows("android", (1, "US", week2_end, None, 50))
    append_rows("ios", {"p_date": week3_end})
    crash_after_first_upsert(job, tmp_path, monkeypatch)
    assert process_and_collect_flags() == [
        (date(2026, 7, 13), "US", -50.0),
        (date(2026, 7, 13), None, 100.0),
    ]

    append_rows("android", (1, None, week2_end, None, 30))
    assert process_and_collect_flags() == [
        (date(2026, 7, 13), "US", -50.0),
        (date(2026, 7, 13), None, -50.0),
    ]


def test_drilldown_removes_outranked_or_refunded_exchanges(spark, tmp_path):
    def append_spend(campaign, **spends):
        add_file(
            input_dir,
            "delivery_core",
            [
                (CURR, {"title": campaign}, name, spend)
                for name, spend in spends.items()
            ],
        )

    def process_and_collect_ranks():
        return values(
            process_available_files(job, input_dir),
            "region",
            "rank",
            "dim_name",
            "curr_share",
        )

    inputs = InputBuilder()
    inputs.segment("US", spend=(1000, 1500), dnu=(500, 500), campaigns=["us1", "us2"])
    inputs.segment("JP", spend=(1000, 1500), dnu=(500, 500), campaigns=["jp"])
    input_dir = inputs.write(tmp_path / "in")
    job = MediaDrilldown(spark, str(tmp_path / "out"), PERIODS, Rules(members_kept=2))

    append_spend("us1", a=60, b=40)
    append_spend("jp", a=50)
    assert process_and_collect_ranks() == [
        ("JP", 1, "a", 100),
        ("US", 1, "a", 60),
        ("US", 2, "b", 40),
    ]
    append_spend("us2", c=100)
    assert process_and_collect_ranks() == [
        ("JP", 1, "a", 100),
        ("US", 1, "c", 50),
        ("US", 2, "a", 30),
    ]
    append_spend("jp", a=-25)
    assert process_and_collect_ranks() == [("US", 1, "c", 50), ("US", 2, "a", 30)]


def test_rank_tombstones_for_many_segments_are_distributed_across_tasks(
    spark, tmp_path
):
    inputs = InputBuilder()
    for i in range(60):
        inputs.segment(f"R{i}", spend=(1000, 1500), dnu=(500, 500), campaigns=[f"c{i}"])
    input_dir = inputs.write(tmp_path / "in")
    add_file(
        input_dir,
        "delivery_core",
        [(CURR, {"title": f"c{i}"}, "a", 50) for i in range(60)],
    )
    assert (
        process_available_files(
            MediaDrilldown(spark, str(tmp_path / "out"), PERIODS), input_dir
        ).count()
        == 60
    )

    files = (tmp_path / "out").glob("media_drilldown/*/details/part-*/*/*.parquet")
    tombstone_counts = [
        pq.ParquetFile(file).read(["_live"])["_live"].to_pylist().count(False)
        for file in files
    ]
    assert sum(tombstone_counts) == 60 * Rules().members_kept
    assert max(tombstone_counts) < 0.6 * sum(tombstone_counts)


def test_merge_parallelism_scales_with_stored_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("adswing.sources.keyed.ROWS_PER_TASK", 100)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in (1, 2):
        table.upsert(spark.range(1000).selectExpr("id", f"{version} AS version"))
    assert values(table.read()) == [(key, 2) for key in range(1000)]
    partition_counts_df = (
        table.read().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(values(partition_counts_df, "count")) < 100

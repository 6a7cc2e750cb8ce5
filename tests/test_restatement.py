"""Test the report tables exposed through the SQL catalog and change detection for restatements."""

from __future__ import annotations

import os
from datetime import date

import pytest

from adswing import Periods, cli
from adswing.operators.restatement import report_changes, get_published_results
from adswing.plans import restatement
from adswing.sources.catalog import ReportCatalog
from adswing.sources.reports import ReportStore
from tests.builders import InputBuilder, add_file, make_df, values

WEEK, NEXT_WEEK = (Periods.ending(date(2026, 7, day), days=7) for day in (4, 11))


def make_numbers_df(spark, *numbers):
    return make_df(spark, "n int", [(number,) for number in numbers])


def test_catalog_refresh_is_atomic_and_excludes_failed_runs(
    spark, tmp_path, monkeypatch
):
    store = ReportStore(spark, os.path.relpath(tmp_path / "it's here"), "weekly")

    def read_visible_values():
        return values(
            spark.sql(
                "SELECT n FROM switched.weekly_a UNION ALL SELECT n FROM switched.weekly_b"
            ),
            "n",
        )

    store.publish(
        WEEK, {"a": make_numbers_df(spark, 1), "b": make_numbers_df(spark, 2)}
    )
    store.publish(
        NEXT_WEEK, {"a": make_numbers_df(spark, 3), "b": make_numbers_df(spark, 4)}
    )
    with pytest.raises(Exception, match="lost 0"):
        failing_df = spark.range(1).selectExpr("int(raise_error('lost ' || id)) AS n")
        store.publish(NEXT_WEEK, {"a": make_numbers_df(spark, 9), "b": failing_df})
    ReportCatalog(store, "switched").refresh()
    assert read_visible_values() == [1, 2, 3, 4]

    store.publish(
        NEXT_WEEK, {"a": make_numbers_df(spark, 5), "b": make_numbers_df(spark)}
    )
    catalog = ReportCatalog(store, "switched")
    snapshots = []
    monkeypatch.setattr(
        catalog,
        "_sql",
        lambda statement: snapshots.append(read_visible_values())
        or spark.sql(statement),
    )
    pre_refresh_df = catalog.table("a")
    catalog.refresh()
    assert snapshots == [[1, 2, 3, 4]] * len(snapshots)
    assert (read_visible_values(), values(pre_refresh_df, "n")) == ([1, 2, 5], [1, 3])


def test_catalog_refresh_unregisters_old_runs_keeps_their_files_and_allows_new_columns(
    spark, tmp_path
):
    store = ReportStore(spark, str(tmp_path), "weekly")
    catalog = ReportCatalog(store, "evolving")
    for run_number in range(3):
        store.publish(WEEK, {"a": make_numbers_df(spark, run_number)})
        catalog.refresh()
    [external_table] = (
        table.name
        for table in spark.catalog.listTables("evolving")
        if table.tableType == "EXTERNAL"
    )
    assert values(spark.table(f"evolving.{external_table}"), "n") == [1, 2]
    assert values(
        spark.read.parquet(*(f"{run_dir}/a" for run_dir in store.obsolete_folders())),
        "n",
    ) == [0, 1]

    store.publish(
        NEXT_WEEK, {"a": make_numbers_df(spark, 7).selectExpr("n", "'new' AS `a note`")}
    )
    catalog.refresh()
    assert values(catalog.table("a"), "curr_end", "n", "a note") == [
        (WEEK.curr_end, 2, None),
        (NEXT_WEEK.curr_end, 7, "new"),
    ]


def test_report_changes_returns_highest_priority_change_per_flag(spark):
    def make_published_results(rows):
        schema = "region string, mode string, media_driver string, cpi_chg_pct double, dnu_chg_pct double, "
        schema += "curr_end date, os string, app_id string, reason_kinds string, event_driver string, "
        df = make_df(
            spark,
            schema
            + "campaign_driver string, creative_driver string, bundle_driver string",
            rows,
        )
        return get_published_results(df, df)

    old = [
        (region, "up", None, 12.0, None)
        for region in ("gone", "mode", "driver", "figure", None)
    ]
    new = [
        ("new", "up"),
        ("mode", "volume", None, 9.0),
        ("driver", "up", "", 12.0),
        ("figure", "up", None, 12.0, 0.0),
    ]
    assert dict(
        values(
            report_changes(
                make_published_results(old), make_published_results([*new, old[-1]])
            ),
            "region",
            "change",
        )
    ) == {
        "new": "added",
        "gone": "withdrawn",
        "mode": "rediagnosed",
        "driver": "rediagnosed",
        "figure": "restated",
        None: "unchanged",
    }


def test_retried_restatement_compares_against_previously_published_report(
    spark, tmp_path, monkeypatch, capsys
):
    inputs = InputBuilder(NEXT_WEEK)
    inputs.segment("US", spend=(1000, 1000), dnu=(500, 250))
    inputs.segment("JP", spend=(1000, 1000), dnu=(500, 500))
    data_dir = inputs.write(tmp_path / "in")
    command = [
        "publish",
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
        "--run-date",
        "2026-07-13",
        "--database=sent",
    ]
    assert cli.main(command) == 0
    assert values(spark.sql("SELECT * FROM sent.history_flags"), "region") == ["US"]

    add_file(
        data_dir,
        "android_region_daily",
        [(1, region, NEXT_WEEK.curr_start, 0, 250) for region in ("US", "JP")],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restatement, "report_changes", lambda old, new: 1 / 0)
        cli.main(command)
    capsys.readouterr()
    assert cli.main(command) == 0
    assert capsys.readouterr().out == "added=1 withdrawn=1\n"
    assert values(
        spark.sql("SELECT * FROM sent.history_diagnosis"), "region", "mode"
    ) == [("JP", "down")]

"""End-to-end tests for batch job outputs and the input checks that block writes."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from adswing import cli
from adswing.operators.feeds import StaleFeedsError
from adswing.plans import history
from adswing.plans.biweekly import run_biweekly_report
from adswing.plans.briefing import run_weekly_briefing
from adswing.plans.budget import run_budget_plan
from adswing.plans.cohort import run_cohort_report
from adswing.plans.reviews import run_follow_up
from adswing.plans.weekly import run_weekly_report
from adswing.queries.settings import DEFAULTS
from adswing.sources.reports import ReportStore
from adswing.sources.schemas import SchemaError
from adswing.sources.tables import TableFolder
from tests.builders import (
    CURR,
    PERIODS,
    InputBuilder,
    add_file,
    parse_utc,
    values,
    write_tables,
)

MONDAY = date(2026, 7, 13)
GATED_JOBS = [
    (run_biweekly_report, PERIODS),
    (run_weekly_report, MONDAY),
    (run_weekly_briefing, MONDAY),
    (run_follow_up, MONDAY),
    (run_budget_plan, MONDAY),
]
JOBS = [*GATED_JOBS, (run_cohort_report, MONDAY)]


@pytest.fixture
def data_dir(spark, tmp_path):
    inputs = InputBuilder(DEFAULTS.weeks)
    inputs.segment("US", spend=(1000, 1500), dnu=(500, 500), campaigns=["c"])
    inputs.rows["android_region_daily"].append(
        (InputBuilder.APP, "US", PERIODS.prev_end, 1000, 500)
    )
    inputs.core("c", "install", "x1", (600, 1200), (300, 300))
    return inputs.write(tmp_path / "in")


@pytest.fixture
def output_dir(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize(("job", "when"), GATED_JOBS)
def test_job_fails_before_writing_on_stale_feeds(
    spark, tmp_path, output_dir, job, when
):
    feed_rows = {
        "android_region_daily": [{"p_date": CURR}],
        "ios_region_daily": [{"p_date": CURR - timedelta(1)}],
    }
    with pytest.raises(StaleFeedsError, match="2026-07-10.*2026-07-11"):
        job(spark, write_tables(tmp_path, feed_rows), str(output_dir), when)
    assert not output_dir.exists()


@pytest.mark.parametrize(("job", "when"), JOBS)
def test_job_fails_before_writing_on_schema_mismatch(
    spark, data_dir, output_dir, job, when
):
    tables = dict(TableFolder(spark, data_dir))
    tables["delivery_core"] = tables["delivery_core"].drop("exchange")
    with pytest.raises(SchemaError, match="delivery_core: column exchange"):
        job(spark, tables, str(output_dir), when)
    assert not output_dir.exists()


def test_weekly_report_does_not_overwrite_biweekly_report_for_same_date(
    spark, data_dir, output_dir, capsys, caplog
):
    options = [
        "--input",
        data_dir,
        "--output",
        str(output_dir),
        "--run-date",
        str(MONDAY),
    ]
    assert cli.main(["biweekly", *options]) == cli.main(["weekly", *options]) == 0

    [biweekly], [weekly] = (
        ReportStore(spark, str(output_dir), name).publications()
        for name in ("biweekly", "weekly")
    )
    assert capsys.readouterr().out.split() == [biweekly.folder, weekly.folder]
    assert "flags=1 detail_rows=2" in caplog.text
    assert values(biweekly.table("overview"), "curr_start", "cpi_text") == [
        (date(2026, 6, 28), "$2.00 → $2.50")
    ]
    assert values(weekly.table("flags"), "curr_start", "curr_cpi") == [
        (date(2026, 7, 5), 3.0)
    ]
    assert set(weekly.schemas) == {
        *("flags", "details", "diagnosis", "market", "matched_edits"),
        *("budget_changes", "graded_evidence", "actions", "client_summaries"),
        *("summary", "overview", "detail_table", "segment_report"),
    }


def test_backfill_resumes_and_retries_without_reprocessing_published_weeks(
    spark, data_dir, output_dir, monkeypatch
):
    run_dates = DEFAULTS.run_dates(back=1, ahead=1)
    backfill = history.Backfill(spark, str(output_dir), run_dates)

    def get_statuses():
        return [backfill.status(run_date) for run_date in run_dates]

    backfill.start(data_dir, max_runs=1)
    [first_publication] = backfill.store.publications()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost 0"):
        failing_df = spark.range(1).selectExpr(
            "int(raise_error('lost ' || id)) AS flags"
        )
        patch.setattr(
            history.summary, "summary_by_filter", lambda flags, rules: failing_df
        )
        backfill.start(data_dir, max_runs=1)
    assert get_statuses() == ["published", "pending", "pending"]

    backfill.start(data_dir)
    assert values(
        backfill.ledger(), "run_date", "status", "flags", "cpi_up", "detail_rows"
    ) == [
        (run_dates[0], "published", 0, 0, 0),
        (run_dates[1], "published", 1, 1, 2),
        (run_dates[2], "refused", None, None, None),
    ]

    for feed in ("android_region_daily", "ios_region_daily"):
        add_file(data_dir, feed, [{"p_date": CURR + timedelta(7)}])
    backfill.start(data_dir)
    assert get_statuses() == ["published"] * 3
    assert backfill.store.publications()[0].folder == first_publication.folder


def test_backfill_ledger_is_available_when_no_week_is_published(
    spark, tmp_path, output_dir
):
    backfill = history.Backfill(spark, str(output_dir), [MONDAY])
    backfill.start(write_tables(tmp_path, {}))
    assert values(backfill.ledger(), "status", "flags", "detail_rows") == [
        ("refused", None, None)
    ]


def test_cli_prints_stop_audit_verdict_counts(data_dir, output_dir, capsys):
    pause_edit = (
        1,
        parse_utc("2026-07-05"),
        "US",
        "Android",
        1,
        "campaign",
        "c",
        "c",
        "status",
        "active",
        "paused",
    )
    add_file(data_dir, "edit_history", [pause_edit])
    assert (
        cli.main(["audit-stops", "--input", data_dir, "--output", str(output_dir)]) == 0
    )
    assert capsys.readouterr().out == "leaking=1\n"


@pytest.mark.parametrize("command", ["weekly", "briefing", "follow-up"])
def test_cli_returns_retryable_exit_code_on_stale_feeds(
    spark, data_dir, output_dir, capsys, command
):
    exit_code = cli.main(
        [
            command,
            "--input",
            data_dir,
            "--output",
            str(output_dir),
            "--run-date",
            "2026-07-20",
        ]
    )
    assert exit_code == cli.EXIT_RETRYABLE
    assert "2026-07-18" in capsys.readouterr().err


def test_cli_reports_missing_table_name(spark, tmp_path, output_dir, capsys):
    assert (
        cli.main(["load", "--input", str(tmp_path), "--output", str(output_dir)])
        == cli.EXIT_BAD_DATA
    )
    assert "table extract_lines" in capsys.readouterr().err


def test_cli_passes_dates_and_thresholds_to_query(spark, data_dir, output_dir):
    options = ["--run-date", "2026-07-06", "--days", "7", "--rule", "move_pct=0"]
    assert (
        cli.main(
            [
                "query",
                "fluctuation_trigger",
                "--input",
                data_dir,
                "--output",
                str(output_dir),
                *options,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(output_dir)), "region", "cpi_chg_pct") == [
        ("US", 0)
    ]


@pytest.mark.parametrize(
    "rule", ["nonsense=1", "members_kept=0", "move_pct=ten", "move_pct=-1"]
)
def test_cli_rejects_invalid_threshold(rule):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "headline", "--input", "unused", "--rule", rule])

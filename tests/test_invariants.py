"""Tests for invariants that must hold for any input data."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from adswing.operators.members import BREAKDOWN
from adswing.queries import drilldown
from adswing.relational.frames import aggregate
from adswing.sources.schemas import CAMPAIGN_FEEDS, DELIVERY_FACTS, REPORT_INPUTS
from tests.awkward import generate_edge_case_rows
from tests.builders import PERIODS, add_file, configured, values, write_tables


def test_results_are_invariant_to_partitioning_duplicate_links_and_out_of_period_rows(
    spark, tmp_path
):
    rows = generate_edge_case_rows(seed=4)
    expected = values(
        drilldown.member_comparison(spark, write_tables(tmp_path / "plain", rows))
    )

    for feed in CAMPAIGN_FEEDS:
        rows[feed] *= 3
    out_of_period_dates = (
        PERIODS.prev_start - timedelta(1),
        PERIODS.curr_end + timedelta(1),
    )
    for fact_table in DELIVERY_FACTS:
        rows[fact_table] += [
            (day, *row[1:]) for row in rows[fact_table] for day in out_of_period_dates
        ]
    for name in REPORT_INPUTS:
        random.Random(0).shuffle(rows[name])
        for part in range(5):
            add_file(tmp_path / "altered", name, rows[name][part::5])

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        assert (
            values(drilldown.member_comparison(spark, str(tmp_path / "altered")))
            == expected
        )


def test_member_shares_sum_to_100_and_ranks_are_contiguous(spark, sample_dir):
    sums = {"share": "sum(curr_share)", "shift": "sum(share_chg_pp)"}
    counts = {
        "members": "count(*)",
        "ranks": "count(DISTINCT rank)",
        "last": "max(rank)",
    }
    breakdowns = aggregate(
        drilldown.member_comparison(spark, sample_dir), BREAKDOWN, **sums, **counts
    ).collect()
    assert breakdowns
    for breakdown in breakdowns:
        assert breakdown.members == breakdown.ranks == breakdown.last
        assert breakdown.share in (None, pytest.approx(100))
        assert breakdown.shift in (None, pytest.approx(0, abs=1e-9))

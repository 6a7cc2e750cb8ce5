"""Test distributed ranking against a Python sort, using groups that span multiple partitions."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from adswing.relational.ranking import (
    number_rows,
    number_rows_per_group,
    build_sort_order,
    pick,
    top_n_rows,
    top_n_per_group,
)
from tests.builders import configured, make_df, values

SCHEMA = "team string, points bigint, id int"


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    teams = ["hot"] * 8 + ["a", "b", "", None]
    return [
        (rng.choice(teams), rng.choice([None, -1, 5, 5, 5, 7]), row_id)
        for row_id in range(600)
    ]


def points_desc_ordering():
    return build_sort_order(largest=["points"], then=["id"])


def sort_by_points_desc(rows):
    return sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))


def reference_ranks_and_totals(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        team_rows = sort_by_points_desc(group)
        total_points = sum(row[1] or 0 for row in team_rows)
        yield from (
            (row[2], rank, total_points) for rank, row in enumerate(team_rows, start=1)
        )


def test_number_rows(spark, rows):
    numbered_df = number_rows(make_df(spark, SCHEMA, rows), points_desc_ordering())
    assert values(numbered_df, "position", "id") == [
        (n, row[2]) for n, row in enumerate(sort_by_points_desc(rows), start=1)
    ]


def test_top_n_rows(spark, rows):
    top_df = top_n_rows(make_df(spark, SCHEMA, rows), points_desc_ordering(), 3)
    assert values(top_df, "position", "id") == [
        (n, row[2]) for n, row in enumerate(sort_by_points_desc(rows)[:3], start=1)
    ]


def test_number_rows_per_group(spark, rows):
    numbered_df = number_rows_per_group(
        make_df(spark, SCHEMA, rows),
        ["team"],
        points_desc_ordering(),
        totals={"all_points": "points"},
    )
    assert values(numbered_df, "id", "position", "all_points") == sorted(
        reference_ranks_and_totals(rows)
    )


def test_top_n_per_group_totals_include_dropped_rows(spark, rows):
    top_df = top_n_per_group(
        make_df(spark, SCHEMA, rows),
        ["team"],
        points_desc_ordering(),
        3,
        {"all_points": "points"},
    )
    assert values(top_df, "id", "rank", "all_points") == sorted(
        row for row in reference_ranks_and_totals(rows) if row[1] <= 3
    )


def test_pick_skips_rows_with_null_ordering_value(spark):
    teams_df = make_df(
        spark,
        SCHEMA,
        [("a", 1, 1), ("a", 2, 2), ("a", None, 3), ("b", None, 4), (None, 0, 5)],
    )
    assert values(pick(teams_df, ["team"], "points")) == [("a", 2, 2), (None, 0, 5)]


def test_ranking_handles_empty_input(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        values(number_rows(empty_df, points_desc_ordering()))
        == values(number_rows_per_group(empty_df, ["team"], points_desc_ordering()))
        == []
    )

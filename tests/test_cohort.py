from __future__ import annotations

from datetime import date

import pytest

from adswing import CohortTokens, Rules
from adswing.operators import snapshots
from adswing.operators.cohort import filter_to_cohort
from adswing.queries import cohort
from adswing.queries.settings import DEFAULTS
from tests.builders import CURR, InputBuilder, make_df, table, values

FRIDAY = date(2026, 7, 10)
MONDAY = date(2026, 7, 13)
TUESDAY = date(2026, 7, 14)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    inputs = InputBuilder(DEFAULTS.weeks)
    inputs.segment("US", spend=(100, 300), dnu=(100, 100))
    inputs.rows["android_campaign_daily"] += [
        (1, "US", CURR, "a_cohort_test", 30, 10),
        (1, "US", CURR, "b_cohortreuse", None, 10),
        (1, "JP", CURR, "b_cohortreuse", None, 40),
        (1, "DE", CURR, "b_cohortreuse", None, None),
    ]
    inputs.core("a_cohort_test", None, None, (0, 999), (0, 7))
    inputs.core("b_cohortreuse", None, None, (0, 80), (0, 7))
    return inputs.write(tmp_path_factory.mktemp("cohort"))


@pytest.fixture(scope="module")
def listings(spark):
    rows = [
        (FRIDAY, "cohort_test", "gone", "g", 500, 1.0),
        (FRIDAY, "cohort_test", "partial", "g", 1, 1.0, "shot", "romance"),
        *[(MONDAY, "cohort_test", "whole", "wolf_a", 60, 2.0)] * 2,
        (MONDAY, "cohortreuse", "whole", "wolf_a", 30, 1.0),
        (MONDAY, "cohort_test", "partial", "", 50, 5.0),
        (MONDAY, "cohortreuse", "partial", None, 50, float("nan")),
        (MONDAY, "other", "outside", "g", 900, 1.0),
        (TUESDAY, "cohort_test", "whole", "wolf_a", 700, 1.0, "shot", "fantasy"),
    ]
    return table(spark, "creative_snapshot", rows)


def test_tokens_match_literally_ignoring_ascii_case(spark):
    expected_groups = {
        "x_K.1_y": "test",
        "k.1 A_B": "test",
        "a_b": "reuse",
        "kx1": None,
        "a-b": None,
        "K.1": None,
    }
    campaigns_df = make_df(
        spark, "campaign_name string", [(name,) for name in [*expected_groups, None]]
    )
    actual = dict(
        values(filter_to_cohort(campaigns_df, CohortTokens(test="k.1", reuse="a_b")))
    )
    assert actual == {name: group for name, group in expected_groups.items() if group}


def test_cpi_falls_back_to_delivery_spend_but_not_installs(spark, data_dir):
    assert values(
        cohort.cohort_cpi(spark, data_dir),
        "region",
        "campaign_name",
        "cpi",
        "cpi_source",
    ) == [
        ("DE", "b_cohortreuse", None, "none"),
        ("JP", "b_cohortreuse", 2.0, "delivery"),
        ("US", "a_cohort_test", 3.0, "bi"),
        ("US", "b_cohortreuse", 8.0, "delivery"),
    ]


def test_country_falls_back_to_delivery_only_if_all_bi_spend_is_null(spark, data_dir):
    columns = (
        "region",
        "position",
        "curr_spend",
        "curr_dnu",
        "curr_cpi",
        "dnu_share_pct",
        "country_cpi",
    )
    assert values(cohort.cohort_by_country(spark, data_dir), *columns) == [
        ("DE", 1, 80, None, None, None, None),
        ("JP", 2, 80, 40, 2.0, None, None),
        ("US", 3, 30, 20, 1.5, 20, 3.0),
    ]


def test_advice_uses_country_cpi_as_baseline(spark, data_dir):
    assert values(
        cohort.cohort_by_campaign(spark, data_dir),
        "cohort_group",
        "position",
        "region",
        "advice",
    ) == [
        ("reuse", 1, "DE", None),
        ("reuse", 2, "JP", None),
        ("reuse", 3, "US", "adjust"),
        ("test", 1, "US", "scale"),
    ]


def test_overview_does_not_double_count_delivery_across_countries(spark, data_dir):
    overview = values(
        cohort.cohort_overview(spark, data_dir),
        "cohort_group",
        "curr_spend",
        "curr_dnu",
    )
    assert overview == [("all", 30, 60), ("reuse", 80, 50), ("test", 30, 10)]


def test_latest_snapshot_is_on_or_before_as_of_date(listings):
    def get_snapshot_metadata(as_of):
        return set(
            values(
                snapshots.get_latest_creative_snapshot(listings, as_of),
                "snapshot_date",
                "partial_day",
            )
        )

    assert get_snapshot_metadata(date(2026, 7, 9)) == set()
    assert get_snapshot_metadata(date(2026, 7, 12)) == {(FRIDAY, False)}
    assert get_snapshot_metadata(MONDAY) == {(MONDAY, True)}


def test_creative_cpi_is_null_unless_all_rows_have_dnu(listings):
    top_df = snapshots.top_creatives(
        snapshots.get_latest_creative_snapshot(listings, MONDAY),
        CohortTokens(),
        Rules(),
    )
    assert values(
        top_df, "position", "creative_id", "spend", "cpi", "theme", "theme_source"
    ) == [
        (1, "partial", 100, None, None, None),
        (2, "whole", 90, 30, "wolf_a", "name_inferred"),
    ]


def test_review_queue_excludes_previously_reviewed_creatives(listings):
    assert values(
        snapshots.build_creative_review_queue(listings, MONDAY, CohortTokens()),
        "creative_id",
    ) == ["whole"]

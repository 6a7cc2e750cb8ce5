"""Tests for the edit-distance join (checked against brute force) and the spend recovered by relinking campaigns.

All names are synthetic.
"""

from __future__ import annotations

import random
from itertools import product

import pytest

from adswing import cli
from adswing.operators import links
from adswing.plans.attribution import Attribution
from adswing.queries.audits import campaign_link_candidates
from adswing.relational.similarity import generate_candidate_pairs, edit_distance_join
from adswing.sources.reports import ReportStore
from adswing.sources.tables import TableFolder
from tests.builders import PERIODS, InputBuilder, make_df, values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def texts(spark, items):
    return make_df(spark, "text string", [(item,) for item in items])


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    alphabet = "aab\x00\n🙂"
    base_texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 1, 3, 6, 9, 10, 14, 15, 20, 21, 40)
    ] + ["a" * 25]
    left, right = (
        [add_typos(rng, text, rng.randint(0, 2), alphabet) for text in base_texts * 9]
        for _ in range(2)
    )
    pairs = (
        (a, b)
        for a, b in product(set(left), set(right))
        if abs(len(a) - len(b)) <= limit
    )
    expected = sorted(
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= limit
    )
    assert (
        values(
            edit_distance_join(texts(spark, [*left, None]), texts(spark, right), limit)
        )
        == expected
    )


def test_long_names_are_compared_without_truncation(spark):
    long_name = " - copy of ".join(map(str, range(900)))
    variants = [
        f"x{long_name}y",
        long_name[:-1],
        f"{long_name[:-3]}abc",
        long_name.replace("450", ""),
    ]
    actual = values(
        edit_distance_join(texts(spark, [long_name]), texts(spark, variants), 2),
        "distance",
        "right_text",
    )
    assert actual == [(1, variants[1]), (2, variants[0])]


def test_candidate_generation_prunes_most_pairs_with_shared_naming_convention(spark):
    rng = random.Random(34)
    syllables = [a + b for a in "bdfklmprstvz" for b in "aeiou"]
    names = [
        f"{''.join(rng.choices(syllables, k=3))}_{rng.choice(['us', 'de', 'jp'])}_android_evergreen_{i}"
        for i in range(20_000)
    ]
    misspelled = [add_typos(rng, name, 2, "xyz") for name in names[::20]]
    assert (
        generate_candidate_pairs(
            texts(spark, misspelled), texts(spark, names), 2
        ).count()
        < 0.02 * 1000 * 20_000
    )


def test_link_candidates_are_ranked_and_confident_matches_restore_drilldown_spend(
    spark, tmp_path
):
    inputs = InputBuilder()
    inputs.segment(
        "US",
        spend=(1000, 1500),
        dnu=(500, 500),
        campaigns=["Été_1", "été_22", " BURST_9 ", "  "],
    )
    for title, spend in (
        (" ÉTÉ_1", 100),
        ("été_22", 200),
        ("burst_9", 300),
        ("été_3", 400),
        ("", 500),
    ):
        inputs.core(title, "install", "x1", (spend, spend))
    data_dir = inputs.write(tmp_path)

    candidates_df = campaign_link_candidates(spark, data_dir)
    assert values(
        candidates_df,
        "campaign_name",
        "rank",
        "candidate",
        "distance",
        "unmatched_spend",
    ) == [
        (" BURST_9 ", 1, "burst_9", 0, 1),
        (" ÉTÉ_1", 1, "Été_1", 0, 200),
        (" ÉTÉ_1", 2, "été_22", 2, 200),
        ("burst_9", 1, " BURST_9 ", 0, 600),
        ("Été_1", 1, " ÉTÉ_1", 0, 1),
        ("Été_1", 2, "été_3", 1, 1),
        ("Été_1", 3, "été_22", 2, 1),
        ("été_3", 1, "Été_1", 1, 800),
        ("été_3", 2, "été_22", 2, 800),
    ]

    def get_drilldown_spend(tables):
        return values(
            Attribution(tables, PERIODS, kinds=["campaign"]).details,
            "curr_spend",
            "dim_name",
        )

    tables = TableFolder(spark, data_dir)
    assert get_drilldown_spend(tables) == [(200, "été_22")]
    relinked_tables = links.relink(tables, candidates_df.filter("rank = 1"))
    assert get_drilldown_spend(relinked_tables) == [
        (200, "été_22"),
        (300, " BURST_9 "),
        (500, "Été_1"),
    ]

    options = [
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
        "--run-date",
        "2026-07-13",
    ]
    assert cli.main(["biweekly", "--relink", *options]) == 0
    details_df = (
        ReportStore(spark, str(tmp_path), "biweekly")
        .read("details")
        .filter("detail_type = 'campaign'")
    )
    assert values(details_df, "curr_spend", "dim_name") == [
        (100, "Été_1"),
        (200, "été_22"),
        (300, " BURST_9 "),
    ]

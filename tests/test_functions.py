from __future__ import annotations

import html
import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from adswing.functions import dates, formats, wording
from adswing.functions.expressions import literal, filtered_array
from adswing.functions.metrics import pct_change, round_half_up
from tests.builders import make_df, parse_utc, values


def evaluate(spark, expression, inputs, data_type="double"):
    df = make_df(spark, f"place int, x {data_type}", enumerate(inputs))
    return [
        result
        for _, result in values(df.selectExpr("place", f"{expression} AS result"))
    ]


@pytest.mark.parametrize(
    ("shown", "examples"),
    [
        (
            formats.money,
            {
                999: "$999",
                999.6: "$1000",
                1250: "$1.2K",
                1.5e6: "$1.50M",
                -1500: "$-1.5K",
                None: "$0",
            },
        ),
        (formats.count, {0.5: "0", 1.5: "2", 999_999: "1000.0K", 2.5e9: "2500.00M"}),
        (
            formats.percent,
            {12.34: "+12.3%", -0.0: "0.0%", -0.04: "-0.0%", 0.04: "+0.0%", None: "-"},
        ),
        (formats.cost, {2.675: "$2.67", 1234.5: "$1234.50", None: "$0.00"}),
        (formats.points, {3: "+3.0pp", -0.04: "-0.0pp", 0: "0.0pp", None: "0.0pp"}),
        (formats.signed_points, {3: "+3.0pp", -0.04: "-0.0pp", None: "+0.0pp"}),
        (
            lambda x: formats.change_class(x, 10),
            {10: "up", 9.99: "flat", -10: "down", None: "flat"},
        ),
    ],
)
def test_display_formats(spark, shown, examples):
    assert evaluate(spark, shown("x"), examples) == list(examples.values())


@pytest.mark.parametrize("places", [0, 1, 2])
def test_fixed_point_rounds_the_exact_binary_value(spark, places):
    numbers = [step / 1000 for step in range(-5000, 5000, 5) if step] + [
        123456789.125,
        1e15,
    ]
    assert evaluate(spark, formats.fixed_point("x", places), numbers) == [
        f"{x:.{places}f}" for x in numbers
    ]


def test_round_half_up_rounds_scaled_double_ties_away_from_zero(spark):
    assert evaluate(
        spark, round_half_up("x", 2), [1.005, 0.125, -0.125, 2.675, None]
    ) == [1.0, 0.13, -0.13, 2.68, None]
    assert math.copysign(1, evaluate(spark, round_half_up("x", 1), [-0.04])[0]) == 1


def test_round_half_up_matches_exact_decimal_arithmetic(spark):
    ties = [step + 0.5 for step in range(-50, 50)] + [2.0**51 + 0.5, 2.0**53 - 1]
    numbers = [
        math.nextafter(tie, target)
        for tie in ties
        for target in (-math.inf, tie, math.inf)
    ]
    expected = [float(Decimal(x).to_integral_value(ROUND_HALF_UP)) for x in numbers]
    assert evaluate(spark, round_half_up("x", 0), numbers) == expected


def test_pct_change_is_null_for_zero_or_null_baseline(spark):
    assert evaluate(spark, pct_change("x", "5"), [0, None, 4]) == [None, None, 25.0]


def test_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\'",
        "\\u0041",
        "%_\\%",
        "line\nbreak",
        "夏 🚀",
        "${spark.master}",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_html_escaping_matches_the_standard_library(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("&<>\"'a;#", k=6)) for _ in range(200)]
    assert evaluate(spark, formats.html_text("x"), [*texts, None], "string") == [
        *map(html.escape, texts),
        "",
    ]


def test_weeks_start_on_sunday(spark):
    sunday = date(2026, 7, 5)
    week_starts = evaluate(
        spark, dates.week_start("x"), [sunday + timedelta(n) for n in range(8)], "date"
    )
    assert week_starts == [sunday] * 7 + [sunday + timedelta(7)]


def test_utc_dates_ignore_the_session_time_zone(spark):
    timestamps = [
        parse_utc(text)
        for text in (
            "2026-07-11 00:00",
            "2026-07-11 23:59:59.999999",
            "1969-12-31 23:59:59.5",
        )
    ]
    assert evaluate(spark, dates.utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    in_date_range = dates.between_utc("x", date(2026, 7, 11), date(2026, 7, 11))
    assert evaluate(
        spark, in_date_range, [*timestamps, parse_utc("2026-07-12")], "timestamp"
    ) == [True, True, False, False]


def test_filtered_array_preserves_order_and_falls_back_when_nothing_matches(spark):
    array_expr = filtered_array(
        [("x > 1", "'a'"), ("x > 2", "'b'"), ("x > 0", "'c'")],
        limit=2,
        fallback="'none'",
    )
    assert evaluate(spark, array_expr, [3, 2, 0, None]) == [
        ["a", "b"],
        ["a", "c"],
        ["none"],
        ["none"],
    ]


def test_templates_format_their_fields(spark):
    sentence_expr = wording.render("{who} isn't {x:money}", who="'It'")
    assert evaluate(spark, sentence_expr, [1250]) == ["It isn't $1.2K"]

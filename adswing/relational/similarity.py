"""Edit distance join using q-gram prefix filtering (Xiao, Wang and Lin, 2008).

One edit changes at most ``q`` of a string's q-grams. Two strings within ``max_distance`` edits therefore share one of
their ``q * max_distance + 1`` rarest q-grams at nearly the same position, and only those pairs are compared. The q-gram
width grows with string length, since long names that follow one convention share all short q-grams with many others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.relational.frames import (
    aggregate,
    derive,
    many_to_many_join,
    look_up,
    project,
)
from adswing.session import materialize

_MAX_QGRAM_WIDTH = 8


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return the distinct ``left_text`` and ``right_text`` pairs whose ``distance`` is at most ``max_distance``.

    Each input is a single column of strings of any length; nulls never match. An edit inserts, deletes or replaces one
    code point. Candidate pairs are verified in the task that generates them, so only true matches are shuffled.
    """
    distance = f"levenshtein(left_text, right_text, {max_distance})"
    scored_pairs = project(
        generate_candidate_pairs(left, right, max_distance),
        ["left_text", "right_text"],
        distance=distance,
    )
    return scored_pairs.filter("distance >= 0").distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Generate the candidate pairs for :func:`edit_distance_join` to verify. The result may contain duplicates."""

    def width_expr(length_expr: str) -> str:
        return f"int(least(greatest(({length_expr}) DIV {2 * max_distance + 1}, 1), {_MAX_QGRAM_WIDTH}))"

    tagged_texts = (
        derive(left.toDF("text"), is_left="true")
        .union(derive(right.toDF("text"), is_left="false"))
        .dropna()
    )
    texts = aggregate(
        tagged_texts,
        ["text"],
        on_left="bool_or(is_left)",
        on_right="bool_or(NOT is_left)",
    )
    texts = materialize(
        derive(texts, id="monotonically_increasing_id()", size="length(text)")
    )

    # The right string's length sets the q-gram width, so tokenize each left string at every width a match could have.
    tolerance = f"IF(on_left, {max_distance}, 0)"
    text_widths = derive(
        texts,
        width=f"explode(sequence({width_expr(f'size - {tolerance}')}, {width_expr(f'size + {tolerance}')}))",
    )
    rarest_qgrams = materialize(
        _select_rarest_qgrams(text_widths, max_distance).join(texts, "id")
    )

    probes = derive(
        rarest_qgrams.filter("on_left"),
        size=f"explode(sequence(size - {max_distance}, size + {max_distance}))",
    )
    left_qgrams, right_qgrams = (
        qgrams.filter(f"width = {width_expr('size')}").selectExpr(
            "gram", "size", f"text {side}_text", f"place {side}_at"
        )
        for side, qgrams in (
            ("left", probes),
            ("right", rarest_qgrams.filter("on_right")),
        )
    )
    return many_to_many_join(left_qgrams, right_qgrams, ["gram", "size"]).filter(
        f"abs(left_at - right_at) <= {max_distance}"
    )


def _select_rarest_qgrams(text_widths: DataFrame, max_distance: int) -> DataFrame:
    # Padding puts the first and last characters in as many q-grams as the middle ones. Strings short enough for the
    # edits to change every q-gram also get the empty q-gram, so they can still match.
    padding = "repeat(chr(0), width - 1)"
    qgrams_expr = f"regexp_extract_all({padding} || text || {padding}, '(?s)(?=(.{{' || width || '}})).', 1)"
    explode_expr = f"posexplode(IF(size <= {max_distance}, array(''), array()) || {qgrams_expr}) AS (index, gram)"
    occurrences = derive(
        text_widths.selectExpr("id", "width", "size", explode_expr),
        place=f"index - int(size <= {max_distance})",
    )
    with_counts = look_up(
        occurrences, aggregate(occurrences, ["gram"], uses="count(*)"), ["gram"]
    )
    ranked = derive(
        with_counts,
        rarity="row_number() OVER (PARTITION BY id, width ORDER BY uses, gram, place)",
    )
    return ranked.filter(f"rarity <= width * {max_distance} + 1").select(
        "id", "width", "gram", "place"
    )

"""Infer a creative's theme from its creative group name.

The model is a decision list (Yarowsky, 1994): each token in a name predicts its most frequent
reviewed theme, and the most reliable token determines the result. The model stores only counts, so
a creative's own review can be subtracted exactly, making every prediction leave-one-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.operators.snapshots import THEME_SOURCE_EXPR
from adswing.relational.frames import aggregate, derive, look_up
from adswing.session import materialize

# Smoothing pseudocount added to each token's review total to avoid overconfidence in rare tokens.
DOUBT = 2

# Fallback token shared by all creatives. Predicts the most frequent theme when no name token has support.
_DEFAULT_TOKEN = "''"


def creative_theme_from_name(snapshots: DataFrame) -> DataFrame:
    """Return each creative with its reviewed theme, the theme predicted from its name, and the theme source."""
    creatives = materialize(
        aggregate(
            snapshots.filter("creative_id IS NOT NULL"),
            ["creative_id"],
            creative_group="min(creative_group)",
            reviewed_theme="min(reviewed_theme)",
        )
    )
    tokens = _tokenize_names(creatives)
    default_tokens = derive(creatives, cue=_DEFAULT_TOKEN)
    decision_list = materialize(
        _build_decision_list(tokens.unionByName(default_tokens))
    )
    # The default token would be a hot join key, so attach its single row with a scalar subquery.
    default_rule = (
        decision_list.filter(f"cue = {_DEFAULT_TOKEN}")
        .selectExpr("struct(* EXCEPT (cue))")
        .scalar()
    )
    fallbacks = default_tokens.withColumn("overall", default_rule).select(
        *default_tokens.columns, "overall.*"
    )
    candidates = _predict_leave_one_out(
        look_up(tokens, decision_list, ["cue"], "left").unionByName(fallbacks)
    )
    priority = f"IF(creative_group != '' AND support > 0, (cue != {_DEFAULT_TOKEN}, reliability, cue), NULL)"
    predictions = aggregate(
        candidates, creatives.columns, guessed_theme=f"max_by(theme, {priority})"
    )
    return derive(predictions, theme_source=THEME_SOURCE_EXPR)


def _tokenize_names(creatives: DataFrame) -> DataFrame:
    """Return one row per creative and distinct case-folded token (``cue``) in its group name."""
    tokens_expr = r"regexp_extract_all(lower(upper(coalesce(creative_group, ''))), '[\\p{L}\\p{M}\\p{N}]+', 0)"
    return derive(creatives, cue=f"explode(array_distinct({tokens_expr}))")


def _build_decision_list(tokens: DataFrame) -> DataFrame:
    """Return one row per token with its top two themes; holding out one review can only promote the runner-up."""
    counts = aggregate(
        tokens.filter("reviewed_theme IS NOT NULL"),
        ["cue", "reviewed_theme"],
        n="count(*)",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY cue ORDER BY n DESC, reviewed_theme DESC)"
    )
    return aggregate(
        derive(counts, place=rank_expr, tally="struct(n, reviewed_theme AS theme)"),
        ["cue"],
        reviews="sum(n)",
        commonest="max(IF(place = 1, tally, NULL))",
        runner_up="max(IF(place = 2, tally, NULL))",
    )


def _predict_leave_one_out(tokens: DataFrame) -> DataFrame:
    """Predict a theme for each creative and token, excluding that creative's own review from the counts."""
    adjusted_counts = [
        f"struct({column}.n - int({column}.theme <=> reviewed_theme) AS n, {column}.theme)"
        for column in ("commonest", "runner_up")
    ]
    return derive(
        derive(tokens, vote=f"greatest({', '.join(adjusted_counts)})"),
        theme="vote.theme",
        support="vote.n",
        reliability=f"vote.n / (reviews - int(reviewed_theme IS NOT NULL) + {DOUBT})",
    )

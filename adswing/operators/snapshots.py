"""Daily creative snapshots. Their metrics cover a single day and are never included in period totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame

from adswing.functions.expressions import first_matching_label, literal
from adswing.functions.metrics import is_finite, ratio, total
from adswing.operators.cohort import filter_to_cohort
from adswing.relational.frames import aggregate, cast_decimals_to_double, derive
from adswing.relational.ranking import number_rows, build_sort_order, top_n_rows
from adswing.rules import CohortTokens, Rules

# Whether a theme comes from a review of the asset or is inferred from the creative group name.
THEME_SOURCE_EXPR = first_matching_label(
    {"reviewed": "reviewed_theme IS NOT NULL", "name_inferred": "creative_group != ''"}
)

_LABEL_COLUMNS = ("creative_group", "screenshot_url", "reviewed_theme")
_SPEC_COLUMNS = ("duration_s", "aspect_ratio", "placement")


def get_latest_creative_snapshot(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the deduplicated rows of the latest snapshot on or before ``as_of``.

    Snapshots are taken before the day ends, so one dated ``as_of`` is marked ``partial_day``.
    """
    available = snapshots.filter(f"snapshot_date <= {literal(as_of)}")
    latest_date = aggregate(available, [], newest="max(snapshot_date)").first().newest
    latest_snapshot = available.filter(
        f"snapshot_date = {literal(latest_date or as_of)}"
    ).distinct()
    return latest_snapshot.selectExpr(
        f"{literal(as_of)} AS as_of",
        "snapshot_date",
        f"snapshot_date = {literal(as_of)} AS partial_day",
        "* EXCEPT (snapshot_date)",
    )


def top_creatives(snapshot: DataFrame, tokens: CohortTokens, rules: Rules) -> DataFrame:
    """Return the cohort's top creatives by spend in a single snapshot.

    CPI is null unless every row of a creative has BI new users, since a partial count would overstate it.
    """
    enriched = derive(
        top_n_rows(
            _aggregate_cohort_creatives(snapshot, tokens),
            _order_by_spend(),
            rules.top_creatives,
        ),
        spend="double(spend)",
        cpi=f"IF(dnu > 0, {ratio('spend', 'dnu')}, NULL)",
        theme="coalesce(reviewed_theme, nullif(creative_group, ''))",
        theme_source=THEME_SOURCE_EXPR,
    )
    return enriched.select(
        *(
            "creative_id",
            "position",
            "creative_group",
            "spend",
            "cpi",
            "screenshot_url",
        ),
        *("theme", "theme_source", *_SPEC_COLUMNS, "snapshot_date", "partial_day"),
    )


def build_creative_review_queue(
    snapshots: DataFrame, as_of: date, tokens: CohortTokens
) -> DataFrame:
    """Return the cohort creatives in the latest snapshot that have never been reviewed, ranked by spend.

    A theme is only confirmed by a manual review of the asset; this ranking sets the review priority.
    """
    reviews = snapshots.filter(
        f"snapshot_date <= {literal(as_of)} AND reviewed_theme IS NOT NULL"
    )
    active_creatives = _aggregate_cohort_creatives(
        get_latest_creative_snapshot(snapshots, as_of), tokens
    )
    unreviewed = active_creatives.join(
        reviews.select("creative_id").distinct(), "creative_id", "left_anti"
    )
    return cast_decimals_to_double(number_rows(unreviewed, _order_by_spend())).select(
        "creative_id",
        "position",
        "creative_group",
        "spend",
        "screenshot_url",
        "snapshot_date",
    )


def _aggregate_cohort_creatives(snapshot: DataFrame, tokens: CohortTokens) -> DataFrame:
    return aggregate(
        filter_to_cohort(snapshot.filter("creative_id IS NOT NULL"), tokens),
        ["creative_id", "snapshot_date", "partial_day"],
        spend=total("spend"),
        dnu=f"IF(bool_and({is_finite('bi_dnu')}), sum(bi_dnu), NULL)",
        **{column: f"min({column})" for column in (*_LABEL_COLUMNS, *_SPEC_COLUMNS)},
    )


def _order_by_spend() -> list[Column]:
    return build_sort_order(largest=["spend"], then=["creative_id"])

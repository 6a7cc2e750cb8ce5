"""Identify the members that explain a segment's change: the top driver of each type, and suspected exits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.expressions import case_by_label, literal
from adswing.operators.compare import period_columns
from adswing.operators.delivery import DETAIL_TYPES, MEMBER_KEYS
from adswing.operators.feeds import SEGMENT
from adswing.operators.mechanisms import (
    cost_mechanism,
    member_status,
    scale_mechanism,
    volume_mechanism,
)
from adswing.operators.members import BREAKDOWN
from adswing.relational.frames import aggregate, derive, project
from adswing.relational.ranking import pick
from adswing.rules import Rules

DRIVER_TYPES = ("event", *DETAIL_TYPES)
# Detail types that can be manually blocked, removed or paused, most specific first.
EXIT_TYPES = ("bundle", "creative", "campaign")

# Member score terms by mode: (weight, key in _SCORE_TERM_TEMPLATES, metric).
SCORE_TERMS = {
    "up": [
        (2, "all", "curr_share"),
        (3, "rise", "share_chg_pp"),
        (0.45, "rise", "cpi_chg_pct"),
        (0.35, "rise", "cpm_chg_pct"),
        (0.35, "fall", "ipm_chg_pct"),
    ],
    "down": [
        (2, "all", "curr_share"),
        (1.5, "fall", "share_chg_pp"),
        (0.45, "fall", "cpi_chg_pct"),
        (0.35, "fall", "cpm_chg_pct"),
        (0.35, "rise", "ipm_chg_pct"),
    ],
    "volume": [(1, "all", "curr_share"), (2, "size", "share_chg_pp")],
}
_SCORE_TERM_TEMPLATES = {
    "all": "{}",
    "rise": "greatest({}, 0)",
    "fall": "greatest(-{}, 0)",
    "size": "abs({})",
}

# Member fields used by the conclusions and advice.
_FINDING_FIELDS = (
    *(
        "detail_type",
        *MEMBER_KEYS,
        "score",
        "mechanism",
        *period_columns("spend", "share", "installs", "clicks", "cpi"),
    ),
    *(
        "curr_cpm",
        "curr_ipm",
        "share_chg_pp",
        "cpi_chg_pct",
        "cpm_chg_pct",
        "ipm_chg_pct",
    ),
)

# Prefer members with current spend over those with only previous spend, then order by score and rank.
_DRIVER_SORT_KEY = (
    "IF(curr_spend > 0 OR prev_spend > 0, (curr_spend > 0, score, -rank), NULL)"
)


def union_events(details: DataFrame, events: DataFrame) -> DataFrame:
    """Union the drill-down rows with the events, treating ``event`` as a fifth detail type."""
    event_members = derive(
        events, detail_type="'event'", dim_sub="'event'", dim_extra="''"
    )
    return details.unionByName(
        event_members.withColumnRenamed("event_name", "dim_name"),
        allowMissingColumns=True,
    )


def driver_score(members: DataFrame) -> DataFrame:
    """Add ``score``: a weighted sum of a member's spend share and its changes in the segment's direction.

    Null metrics contribute 0. Events are scored on share and CPI only.
    """

    def term_expr(weight: float, template_key: str, metric: str) -> str:
        if metric in ("cpm_chg_pct", "ipm_chg_pct"):
            metric = f"IF(detail_type = 'event', NULL, {metric})"
        return f"{weight} * " + _SCORE_TERM_TEMPLATES[template_key].format(
            f"coalesce({metric}, 0)"
        )

    score_exprs = {
        mode: " + ".join(term_expr(*term) for term in terms)
        for mode, terms in SCORE_TERMS.items()
    }
    return derive(members, score=case_by_label("mode", score_exprs))


def select_best_drivers(scored_members: DataFrame) -> DataFrame:
    """Return the member that best explains the segment's change, per segment and detail type."""
    return pick(scored_members, BREAKDOWN, _DRIVER_SORT_KEY)


def select_top_spenders(details: DataFrame) -> DataFrame:
    """Return the member with the highest current spend per segment and detail type."""
    return pick(details, BREAKDOWN, "(curr_spend, -rank)")


def find_suspected_exits(members: DataFrame, rules: Rules) -> DataFrame:
    """Return the largest exited member of each type whose previous CPI is consistent with its segment's change.

    Losing cheap traffic can raise a segment's CPI; the other modes look for expensive traffic.
    """
    return pick(
        member_status(members, rules), BREAKDOWN, _exit_sort_key_expr(rules)
    ).drop("status")


def build_segment_findings(
    flags: DataFrame, candidates: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate ``candidates`` (members and events) into one row of findings per flag.

    Adds structs for each type's top driver (``event``, ``campaign``, ...) and suspected exit
    (``bundle_exit``, ...), each null if there is none, the counts ``detail_rows`` and ``events``,
    and the segment's mechanism codes. One join and one aggregation with the same partitioning
    select all eight structs. Reasons, evidence and advice are then projections of this row.
    """
    segment_context = project(
        flags, [*SEGMENT, "mode"], seg_prev_cpi="prev_cpi", flag="struct(*)"
    )
    scored_members = driver_score(
        segment_context.join(candidates, list(SEGMENT), "left")
    )
    with_sort_keys = project(
        member_status(cost_mechanism(scored_members, rules), rules),
        [*BREAKDOWN, "flag"],
        member=f"struct({', '.join(_FINDING_FIELDS)})",
        as_driver=_DRIVER_SORT_KEY,
        as_exit=_exit_sort_key_expr(rules),
    )

    def top_member_expr(detail_type: str, sort_key: str) -> str:
        return f"max_by(member, IF(detail_type = {literal(detail_type)}, {sort_key}, NULL))"

    findings = aggregate(
        with_sort_keys,
        SEGMENT,
        flag="any_value(flag)",
        **{
            driver_type: top_member_expr(driver_type, "as_driver")
            for driver_type in DRIVER_TYPES
        },
        **{
            f"{exit_type}_exit": top_member_expr(exit_type, "as_exit")
            for exit_type in EXIT_TYPES
        },
        detail_rows="count_if(detail_type != 'event')",
        events="count_if(detail_type = 'event')",
    )
    return scale_mechanism(
        volume_mechanism(
            findings.drop(*SEGMENT).select("flag.*", "*").drop("flag"), rules
        ),
        rules,
    )


def _exit_sort_key_expr(rules: Rules) -> str:
    conditions = [
        f"detail_type IN ({', '.join(map(literal, EXIT_TYPES))})",
        "status = 'exited'",
        f"(prev_share >= {rules.min_exit_share_pct} OR prev_spend >= {rules.min_exit_spend})",
        "prev_cpi > 0 AND seg_prev_cpi > 0",
        f"IF(mode = 'up', prev_cpi <= seg_prev_cpi * {rules.cheap_factor},"
        f" prev_cpi >= seg_prev_cpi * {rules.expensive_factor})",
    ]
    return f"IF({' AND '.join(conditions)}, (prev_spend, -rank), NULL)"

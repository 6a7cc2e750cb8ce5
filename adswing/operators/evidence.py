"""Time-aware evidence grading: an edit confirms a finding only if the member's delivery changed afterwards."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from adswing.functions import wording
from adswing.functions.dates import between, utc_date, format_utc_timestamp
from adswing.functions.expressions import (
    case_by_label,
    concat_non_null,
    literal,
    label_position,
    map_labels,
)
from adswing.functions.metrics import ratio, total
from adswing.functions.wording import render
from adswing.operators import edits
from adswing.operators.delivery import (
    CAMPAIGN_MEMBER_KEYS,
    DETAIL_TYPES,
    sum_subtotals,
    aggregate_daily_members,
)
from adswing.operators.diagnosis import EXIT_EFFECT
from adswing.operators.feeds import SEGMENT
from adswing.operators.members import SEGMENT_MEMBER
from adswing.operators.stops import find_stops
from adswing.periods import Periods
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.rules import Rules
from adswing.sources.tables import Tables

CONFIRMATION_COLUMNS = (
    *(*SEGMENT_MEMBER, "edit_id", "edited_at", "intent", "before_days", "after_days"),
    *(
        "before_spend",
        "after_spend",
        "before_cpi",
        "after_cpi",
        "took_effect",
        "explains",
    ),
)
_MEASURES = ("spend", "installs")
_LINE_KINDS = ("scale", "market", "budget", "exit", "driver")


def daily_delivery(
    members: DataFrame, links: DataFrame, tables: Tables, periods: Periods
) -> DataFrame:
    """Return daily spend and installs for the given published members across both periods.

    The number of published members per segment is bounded, so join fan-out is bounded by a constant.
    """
    member_campaigns = look_up(
        links, members.select(*SEGMENT_MEMBER).distinct(), SEGMENT
    )
    member_campaigns = member_campaigns.filter(
        "detail_type != 'campaign' OR dim_name = campaign_name"
    )
    facts = aggregate_daily_members(
        tables,
        member_campaigns,
        between("date_utc", periods.prev_start, periods.curr_end),
    )
    return sum_subtotals(
        look_up(member_campaigns, facts, CAMPAIGN_MEMBER_KEYS),
        [*SEGMENT_MEMBER, "date_utc"],
        _MEASURES,
    )


def dated_exits(
    exits: DataFrame, daily_totals: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Return each suspected exit with the date its :func:`daily_delivery` stopped, or null for a gradual decline."""
    stop_dates = find_stops(daily_totals, SEGMENT_MEMBER, periods.curr_end, rules)
    return look_up(exits.select(*SEGMENT_MEMBER), stop_dates, SEGMENT_MEMBER, "left")


def add_edit_windows(
    matched_edits: DataFrame, daily_totals: DataFrame, periods: Periods, rules: Rules
) -> DataFrame:
    """Add the day count and the member's spend and installs for the windows before and after each edit date.

    Both windows are clipped to the periods. Edits are deduplicated to one row per member and day before the join,
    matching the grain of :func:`daily_delivery`.
    """
    matched_edits = derive(matched_edits, edit_date=utc_date("edited_at"))
    edit_date_keys = [*SEGMENT_MEMBER, "edit_date"]
    window_days = rules.edit_effect_days
    datediff_templates = {
        "before": "datediff(edit_date, {})",
        "after": "datediff({}, edit_date)",
    }
    agg_exprs = {
        f"{window}_{measure}": total(
            measure, f"{template.format('date_utc')} BETWEEN 1 AND {window_days}"
        )
        for window, template in datediff_templates.items()
        for measure in _MEASURES
    }
    window_totals = aggregate(
        look_up(
            matched_edits.select(*edit_date_keys).distinct(),
            daily_totals,
            SEGMENT_MEMBER,
        ),
        edit_date_keys,
        **agg_exprs,
    )
    date_bounds = {
        "before": literal(periods.prev_start),
        "after": literal(periods.curr_end),
    }
    day_count_exprs = {
        f"{window}_days": f"least({datediff_templates[window].format(bound)}, {window_days})"
        for window, bound in date_bounds.items()
    }
    zero_fill_exprs = {column: f"coalesce({column}, 0)" for column in agg_exprs}
    return derive(
        look_up(matched_edits, window_totals, edit_date_keys, "left"),
        **zero_fill_exprs,
        **day_count_exprs,
    )


def edit_confirmation(
    edit_windows: DataFrame, flags: DataFrame, rules: Rules
) -> DataFrame:
    """Flag whether each edit ``took_effect`` on daily spend and whether it ``explains`` the segment's change."""
    with_cpi = derive(
        look_up(edit_windows, flags.select(*SEGMENT, "mode", "dnu_chg_pct"), SEGMENT),
        intent=edits.intent_expr(),
        **{
            f"{window}_cpi": ratio(f"{window}_spend", f"{window}_installs")
            for window in ("before", "after")
        },
    )
    intent_sign = case_by_label("intent", {"up": "1", "down": "-1"})
    # Cross-multiply by day counts instead of dividing to keep the comparison exact. It is false if a window has no days.
    spend_delta = (
        f"{intent_sign} * (after_spend * before_days - before_spend * after_days)"
    )
    took_effect = f"{spend_delta} > 0 AND 100 * {spend_delta} >= {rules.move_pct} * abs(before_spend) * after_days"
    consistency_conditions = {
        "up": "after_cpi > before_cpi",
        "down": "after_cpi < before_cpi",
        "volume": f"{intent_sign} * dnu_chg_pct > 0",
    }
    effect_conditions = {
        "took_effect": took_effect,
        "explains": f"{took_effect} AND {case_by_label('mode', consistency_conditions)}",
    }
    return cast_decimals_to_double(
        derive(
            with_cpi,
            **{
                name: f"({condition}) IS TRUE"
                for name, condition in effect_conditions.items()
            },
        )
    )


def build_graded_evidence_lines(
    findings: DataFrame,
    budget_changes: DataFrame,
    confirmations: DataFrame,
    exit_dates: DataFrame,
) -> DataFrame:
    """Build numbered scale, market, budget change, exit and driver lines. The line count per segment is bounded."""
    budget_text_exprs = {
        finding: render(template) for finding, template in wording.BUDGET_LINES.items()
    }
    line_dfs = [
        project(
            findings,
            SEGMENT,
            line_kind="'scale'",
            line_text=render(wording.EVIDENCE["scale"]),
        ),
        _build_market_lines(findings),
        project(
            budget_changes.filter("finding != 'steady'"),
            [*SEGMENT, "detail_type", "dim_name", "rank"],
            line_kind="'budget'",
            line_text=case_by_label("finding", budget_text_exprs),
        ),
        _build_finding_lines(findings, confirmations, exit_dates),
    ]
    sort_order = f"{label_position('line_kind', _LINE_KINDS)}, {label_position('detail_type', DETAIL_TYPES)}, rank"
    position = (
        f"row_number() OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY {sort_order})"
    )
    lines = derive(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), line_dfs),
        position=position,
    )
    return lines.select(
        *SEGMENT,
        "position",
        "line_kind",
        "detail_type",
        "dim_name",
        "grade",
        "edit_id",
        "line_text",
    )


def _build_market_lines(findings: DataFrame) -> DataFrame:
    def comparison_text_expr(rate: str) -> str:
        parts = (
            wording.render_if_not_null(template, column.format(rate))
            for column, template in wording.MARKET_PARTS.items()
        )
        return f"IF(market_{rate}_chg_pct IS NOT NULL, {concat_non_null(' ', literal(rate.upper()), *parts)}, NULL)"

    with_market_data = findings.filter(
        "coalesce(market_cpi_chg_pct, market_cpm_chg_pct) IS NOT NULL"
    )
    text = render(
        wording.MARKET_LINE,
        rates=concat_non_null(
            ", ", comparison_text_expr("cpi"), comparison_text_expr("cpm")
        ),
    )
    return project(with_market_data, SEGMENT, line_kind="'market'", line_text=text)


def _build_finding_lines(
    findings: DataFrame, confirmations: DataFrame, exit_dates: DataFrame
) -> DataFrame:
    proof_conditions = {"exit": "took_effect AND intent = 'down'", "driver": "explains"}
    edit_struct = "struct(edited_at, edit_id, object_type, object_name, field, old_value, new_value)"
    latest_proof_exprs = {
        f"{finding}_proof": f"max(IF({condition}, {edit_struct}, NULL))"
        for finding, condition in proof_conditions.items()
    }
    member_evidence = confirmations.unionByName(exit_dates, allowMissingColumns=True)
    member_evidence = aggregate(
        member_evidence,
        SEGMENT_MEMBER,
        **latest_proof_exprs,
        stop_date="max(stop_date)",
    )
    member_findings = look_up(
        edits.explode_findings(findings), member_evidence, SEGMENT_MEMBER, "left"
    )
    proof_expr = case_by_label(
        "finding", {finding: f"{finding}_proof" for finding in proof_conditions}
    )
    graded_findings = derive(
        member_findings,
        grade=edits.grade(f"{proof_expr} IS NOT NULL"),
        proof=f"IF(consistent, {proof_expr}, NULL)",
    )

    template_fields = {
        "grade": "grade",
        "kind": map_labels("detail_type", wording.DIMENSION_LABELS),
        "effect": map_labels(map_labels("mode", EXIT_EFFECT), wording.EXIT_EFFECTS),
    }
    text_exprs = {
        finding: render(template, of="member", **template_fields)
        for finding, template in wording.GRADED_FINDINGS.items()
    }
    change_log_text = render(
        wording.CHANGE_LOG_EVIDENCE,
        of="proof",
        time=format_utc_timestamp("proof.edited_at"),
    )
    stop_date_text = render(
        wording.STOP_DATE, stop_date="IF(finding = 'exit', string(stop_date), NULL)"
    )
    return project(
        graded_findings,
        [*SEGMENT, "detail_type", "dim_name", "grade", "proof.edit_id"],
        line_kind="finding",
        line_text=concat_non_null(
            " ", case_by_label("finding", text_exprs), stop_date_text, change_log_text
        ),
    )

"""Build each segment's headline, reasons and evidence from its findings.

All transforms are projections over one row per segment, so none requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions import formats, wording
from adswing.functions.expressions import (
    NULL_STRING,
    case_by_label,
    first_matching_label,
    concat_non_null,
    literal,
    named_struct,
    map_labels,
    filtered_array,
)
from adswing.functions.wording import render
from adswing.operators.delivery import DETAIL_TYPES
from adswing.operators.drivers import DRIVER_TYPES, EXIT_TYPES
from adswing.operators.feeds import SEGMENT
from adswing.relational.frames import derive, unnest
from adswing.rules import Rules

# Maps a segment's mode to the effect of an exit on cost.
EXIT_EFFECT = {
    "down": "high_cost_exit",
    "up": "low_cost_exit",
    "volume": "exit_unclear",
}

DRIVER_COLUMNS = tuple(f"{driver_type}_driver" for driver_type in DRIVER_TYPES)

_NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def add_headline(flags: DataFrame) -> DataFrame:
    """Add a one-line ``headline`` and its component columns. ``flags`` must include ``volume_code``."""

    def by_mode(volume_expr: str, cost_expr: str) -> str:
        return f"IF(mode = 'volume', {volume_expr}, {cost_expr})"

    code_conditions = {
        "cpi_rose": "mode = 'up'",
        "cpi_improved": "mode = 'down'",
        "dnu_rose": "dnu_chg_pct > 0",
    }
    headline_parts = derive(
        flags,
        headline_code=first_matching_label(code_conditions, "dnu_fell"),
        before_text=by_mode(formats.count("prev_dnu"), formats.cost("prev_cpi")),
        after_text=by_mode(formats.count("curr_dnu"), formats.cost("curr_cpi")),
        change_text=formats.percent(by_mode("dnu_chg_pct", "cpi_chg_pct")),
    )
    template_fields = {
        "segment": wording.segment_label(),
        "volume_reason": map_labels("volume_code", wording.VOLUME_REASONS),
    }
    headline_exprs = {
        code: render(template, **template_fields)
        for code, template in wording.HEADLINES.items()
    }
    return derive(
        headline_parts, headline=case_by_label("headline_code", headline_exprs)
    )


def build_operation_evidence(findings: DataFrame, rules: Rules) -> DataFrame:
    """Return each segment's most specific suspected blocks, removals or pauses, with their likely effect."""
    exit_fields = ("detail_type", "dim_name", "prev_spend", "prev_share", "prev_cpi")
    return unnest(findings, _exits_expr(rules)).selectExpr(
        *SEGMENT,
        "position",
        *(f"item.{field}" for field in exit_fields),
        f"{map_labels('mode', EXIT_EFFECT)} AS effect",
    )


def select_main_reasons(findings: DataFrame, rules: Rules) -> DataFrame:
    """Return the top drivers whose own changes meet the thresholds, falling back to ``overall``."""
    return unnest(findings, _reasons_expr(rules)).select(
        *SEGMENT,
        "position",
        "item.reason_kind",
        "item.dim_name",
        "item.dim_sub",
        "scale_code",
    )


def build_evidence_lines(findings: DataFrame, rules: Rules) -> DataFrame:
    """Return the evidence lines for each segment's conclusion, numbered in display order."""
    return unnest(_with_exits(findings, rules), _evidence_expr(rules)).select(
        *SEGMENT, "position", "item.*"
    )


def conclusions(findings: DataFrame, rules: Rules) -> DataFrame:
    """Add ``headline``, ``reason_text`` and the arrays ``reasons`` and ``evidence``."""
    segment_conclusions = derive(
        _with_exits(add_headline(findings), rules),
        reasons=_reasons_expr(rules),
        evidence=_evidence_expr(rules),
    )
    reason_line = render(wording.REASON_LINE, reasons="array_join(reasons.text, '; ')")
    scale_note = map_labels("scale_code", wording.SCALE_NOTES)
    return derive(
        segment_conclusions, reason_text=concat_non_null(" ", reason_line, scale_note)
    )


def build_segment_diagnosis(segment_conclusions: DataFrame) -> DataFrame:
    """Flatten the conclusions into one row of scalar columns per segment."""
    return segment_conclusions.selectExpr(
        *SEGMENT,
        "mode",
        "detail_rows > 0 AS has_details",
        *(
            f"{driver_type}.dim_name AS {column}"
            for driver_type, column in zip(DRIVER_TYPES, DRIVER_COLUMNS)
        ),
        "array_join(reasons.reason_kind, ',') AS reason_kinds",
        "array_join(evidence.evidence_kind, ',') AS evidence_kinds",
        "volume_code",
        "scale_code",
        "headline",
        "reason_text",
        r"array_join(evidence.line_text, '\n') AS evidence_text",
    )


def _exits_expr(rules: Rules) -> str:
    exits = [
        (f"{exit_type}_exit IS NOT NULL", f"{exit_type}_exit")
        for exit_type in EXIT_TYPES
    ]
    return filtered_array(exits, rules.max_exits)


def _with_exits(findings: DataFrame, rules: Rules) -> DataFrame:
    return derive(findings, exits=_exits_expr(rules))


def _build_reason_conditions(rules: Rules) -> dict[str, dict[str, str]]:
    """Return the predicates that qualify a top driver as a reason, by type and mode. Unlisted modes never qualify."""
    increased = f">= {rules.move_pct}"
    decreased = f"<= {-rules.move_pct}"

    def share_and_cpi_conditions(driver_type: str) -> dict[str, str]:
        has_major_share = f"{driver_type}.curr_share >= {rules.major_share_pct}"
        return {
            "up": f"{has_major_share} AND {driver_type}.cpi_chg_pct {increased}",
            "down": f"{has_major_share} AND {driver_type}.cpi_chg_pct {decreased}",
        }

    return {
        "campaign": {
            "up": f"campaign.cpi_chg_pct {increased}",
            "down": f"campaign.cpi_chg_pct {decreased}",
            "volume": "campaign IS NOT NULL",
        },
        "media": {
            "up": f"media.cpm_chg_pct {increased} OR media.ipm_chg_pct {decreased}"
            f" OR media.share_chg_pp >= {rules.media_shift_pp}",
            "down": f"media.cpm_chg_pct {decreased} OR media.ipm_chg_pct {increased}",
        },
        "creative": share_and_cpi_conditions("creative"),
        "bundle": share_and_cpi_conditions("bundle"),
    }


def _reasons_expr(rules: Rules) -> str:
    """Build the array expression for a segment's reasons, each with its member and text."""

    def reason_struct(
        reason_kind: str, dim_name: str = NULL_STRING, dim_sub: str = NULL_STRING
    ) -> str:
        text = render(wording.REASONS[reason_kind], of=reason_kind)
        return named_struct(
            reason_kind=literal(reason_kind),
            dim_name=dim_name,
            dim_sub=dim_sub,
            text=text,
        )

    candidate_reasons = [
        (
            case_by_label("mode", conditions),
            reason_struct(
                driver_type, f"{driver_type}.dim_name", f"{driver_type}.dim_sub"
            ),
        )
        for driver_type, conditions in _build_reason_conditions(rules).items()
    ]
    return filtered_array(
        candidate_reasons, rules.max_reasons, fallback=reason_struct("overall")
    )


def _evidence_expr(rules: Rules) -> str:
    """Build the array expression for a segment's evidence lines: scale, the ``exits`` column, then top drivers."""

    def line_struct(evidence_kind: str, text: str, **fields: str) -> str:
        defaults = {
            "dim_name": NULL_STRING,
            "share": _NULL_DOUBLE,
            "cpi_chg_pct": _NULL_DOUBLE,
            "code": NULL_STRING,
        }
        return named_struct(
            evidence_kind=literal(evidence_kind), **(defaults | fields), line_text=text
        )

    def exit_line(member: str) -> str:
        effect = map_labels("mode", EXIT_EFFECT)
        text = render(
            wording.EVIDENCE["exit"],
            of=member,
            effect=map_labels(effect, wording.EXIT_EFFECTS),
        )
        return line_struct(
            "exit",
            text,
            dim_name=f"{member}.dim_name",
            share=f"{member}.prev_share",
            code=effect,
        )

    def driver_line(driver_type: str) -> str:
        code = "media.mechanism" if driver_type == "media" else NULL_STRING
        return line_struct(
            driver_type,
            render(
                wording.EVIDENCE[driver_type],
                of=driver_type,
                how=map_labels(code, wording.COST_MECHANISMS),
            ),
            dim_name=f"{driver_type}.dim_name",
            share=f"{driver_type}.curr_share",
            cpi_chg_pct=f"{driver_type}.cpi_chg_pct",
            code=code,
        )

    exits = [f"get(exits, {index})" for index in range(rules.max_exits)]
    # If a segment has only one event, include it only when its share change meets the threshold.
    include_event = f"event IS NOT NULL AND (events > 1 OR abs(event.share_chg_pp) >= {rules.event_shift_pp})"
    candidate_lines = [
        (
            "true",
            line_struct(
                "scale", render(wording.EVIDENCE["scale"]), cpi_chg_pct="cpi_chg_pct"
            ),
        ),
        *((f"{member} IS NOT NULL", exit_line(member)) for member in exits),
        (include_event, driver_line("event")),
        *(
            (f"{detail_type} IS NOT NULL", driver_line(detail_type))
            for detail_type in DETAIL_TYPES
        ),
    ]
    return filtered_array(candidate_lines, rules.max_evidence_lines)

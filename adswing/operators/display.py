"""Format the report's tables as display text."""

from __future__ import annotations

from enum import Enum, auto

from pyspark.sql import DataFrame

from adswing.functions import formats, wording
from adswing.functions.expressions import (
    NULL_STRING,
    case_by_label,
    concat_non_null,
    literal,
    label_position,
    named_struct,
)
from adswing.functions.wording import render
from adswing.operators.delivery import DETAIL_TYPES
from adswing.operators.feeds import SEGMENT, segment_key
from adswing.operators.mechanisms import member_status
from adswing.operators.members import BREAKDOWN
from adswing.relational.frames import aggregate, derive, look_up, project, unnest
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.rules import Rules

RATE_FORMATS = {"cpi": formats.cost, "cpm": formats.cost, "ipm": formats.rate}
_BRIEFING_SECTIONS = (
    "country",
    "action",
    "headline",
    "reasons",
    "evidence",
    *DETAIL_TYPES,
)


class EscapeMode(Enum):
    """Controls which text is HTML-escaped. Key columns are never escaped."""

    NOTHING = auto()
    MEMBER_TABLES = auto()
    EVERYTHING = auto()


def overview_table(
    flags: DataFrame, rules: Rules, escape: EscapeMode = EscapeMode.MEMBER_TABLES
) -> DataFrame:
    """Return one display row per flag, with an anchor linking to its report block. Requires ``position``.

    ``EscapeMode.EVERYTHING`` also adds ``segment_text`` to display in place of the key columns.
    """

    def change_columns(measure: str) -> dict[str, str]:
        return {
            f"{measure}_chg_text": formats.percent(f"{measure}_chg_pct"),
            f"{measure}_class": formats.change_class(
                f"{measure}_chg_pct", rules.move_pct
            ),
        }

    overview = project(
        segment_key(flags),
        [*SEGMENT, "position", "trigger_metric"],
        spend_text=render("{prev_spend:money} → {curr_spend:money}"),
        **change_columns("spend"),
        dnu_text=formats.count("curr_dnu"),
        **change_columns("dnu"),
        cpi_text=render("{prev_cpi:cost} → {curr_cpi:cost}"),
        **change_columns("cpi"),
        anchor="'seg-' || replace(coalesce(segment_key, ''), '|', '-')",
    )
    if escape is not EscapeMode.EVERYTHING:
        return overview
    return derive(
        overview,
        anchor=formats.html_text("anchor"),
        segment_text=formats.html_text(wording.segment_label()),
    )


def detail_table(
    details: DataFrame, rules: Rules, escape: EscapeMode = EscapeMode.MEMBER_TABLES
) -> DataFrame:
    """Return one display row per top-ranked member."""
    return _format_member_rows(
        details, rules, escaped=escape is not EscapeMode.NOTHING
    ).drop("dim_name")


def segment_report(
    segment_conclusions: DataFrame,
    details: DataFrame,
    rules: Rules,
    escape: EscapeMode = EscapeMode.MEMBER_TABLES,
) -> DataFrame:
    """Build each segment's report block as numbered lines: conclusion, evidence, then the four detail tables.

    By default, each line is escaped as in its source table. Use ``EscapeMode.EVERYTHING`` for HTML and
    ``EscapeMode.NOTHING`` for plain text.
    """

    def line_struct(
        text: str, subject: str = NULL_STRING, no_data: str = "false"
    ) -> str:
        return named_struct(subject=subject, no_data=no_data, line_text=text)

    label = concat_non_null(" · ", formats.named("name"), "nullif(subline, '')")
    member_lines = project(
        _format_member_rows(details, rules, escaped=escape is EscapeMode.MEMBER_TABLES),
        [*BREAKDOWN, "rank"],
        line=line_struct(render(wording.MEMBER_LINE, label=label), subject="dim_name"),
    )
    # Each collected list is bounded by ``rules.members_shown``.
    sorted_lines_template = (
        "sort_array(collect_list((rank, line)) FILTER (WHERE detail_type = '{}')).line"
    )
    detail_tables = aggregate(
        member_lines,
        SEGMENT,
        **{
            f"{detail_type}_lines": sorted_lines_template.format(detail_type)
            for detail_type in DETAIL_TYPES
        },
    )

    header = render(wording.SEGMENT_HEADER, segment=wording.segment_label())
    placeholder = line_struct(literal(wording.NO_MEMBERS), no_data="true")
    sections = {
        "header": f"array({line_struct(header)})",
        "headline": f"array({line_struct('headline')})",
        "reasons": f"array({line_struct('reason_text')})",
        "evidence": f"transform(evidence, e -> {line_struct('e.line_text', subject='e.dim_name')})",
        **{
            detail_type: f"IF(size({detail_type}_lines) > 0, {detail_type}_lines, array({placeholder}))"
            for detail_type in DETAIL_TYPES
        },
    }
    section_structs = ", ".join(
        named_struct(section=literal(name), lines=lines)
        for name, lines in sections.items()
    )
    section_rows = unnest(
        segment_conclusions.join(detail_tables, list(SEGMENT), "left"),
        f"array({section_structs})",
        "section_no",
    )
    line_rows = unnest(
        section_rows.select(*SEGMENT, "section_no", "item.*"), "lines", "line_no"
    )
    lines = line_rows.select(*SEGMENT, "section_no", "section", "line_no", "item.*")
    return (
        derive(lines, line_text=formats.html_text("line_text"))
        if escape is EscapeMode.EVERYTHING
        else lines
    )


def build_briefing_lines(
    summaries: DataFrame,
    actions: DataFrame,
    flags: DataFrame,
    report_lines: DataFrame,
    evidence: DataFrame,
) -> DataFrame:
    """Build each country's briefing as numbered HTML lines: summary, actions, then segments by position.

    ``report_lines`` is the unescaped output of :func:`segment_report`. Its evidence section is replaced by the
    graded ``evidence``.
    """
    graded_evidence = project(
        evidence,
        [*SEGMENT, "grade", "line_text"],
        section="'evidence'",
        step="position",
        subject="dim_name",
    )
    body_lines = report_lines.filter(
        "section NOT IN ('header', 'evidence')"
    ).withColumnRenamed("line_no", "step")
    segment_lines = graded_evidence.unionByName(
        body_lines.drop("section_no", "no_data"), allowMissingColumns=True
    )
    lines = look_up(segment_lines, flags.select(*SEGMENT, "position"), SEGMENT)
    for intro_lines in (
        project(summaries, ["region"], section="'country'", line_text="summary"),
        project(
            actions,
            ["region", "line_text"],
            section="'action'",
            step="priority",
            subject="target",
        ),
    ):
        lines = lines.unionByName(
            derive(intro_lines, position="0"), allowMissingColumns=True
        )
    section_no = label_position("section", _BRIEFING_SECTIONS)
    return project(
        number_rows_per_group(
            lines,
            ["region"],
            build_sort_order(then=["position", section_no, "step"]),
            "line_no",
        ),
        ["region", "line_no", "section", "os", "app_id"],
        subject=f"IF(subject IS NULL, NULL, {formats.html_text('subject')})",
        grade="grade",
        line_html=formats.html_text("line_text"),
    )


def _format_member_rows(details: DataFrame, rules: Rules, escaped: bool) -> DataFrame:
    rate_exprs = {}
    for rate, formatter in RATE_FORMATS.items():
        change_column = f"{rate}_chg_pct"
        rate_overrides = {"exited": f"{formatter(f'prev_{rate}')} || ' → exited'"}
        change_overrides = {"exited": "'-'", "new": "'new'"}
        rate_exprs[f"{rate}_text"] = case_by_label(
            "status", rate_overrides, formatter(f"curr_{rate}")
        )
        rate_exprs[f"{rate}_chg_text"] = case_by_label(
            "status", change_overrides, formats.percent(change_column)
        )
        rate_exprs[f"{rate}_class"] = formats.change_class(
            change_column, rules.move_pct
        )

    subline_parts = [
        f"IF({column} IN ('', 'NULL'), NULL, {column})"
        for column in ("dim_sub", "dim_extra")
    ]
    format_text = formats.html_text if escaped else "coalesce({}, '')".format
    top_members = derive(
        member_status(details.filter(f"rank <= {rules.members_shown}"), rules),
        name=format_text("dim_name"),
        subline=format_text(concat_non_null(" · ", *subline_parts)),
    )
    return project(
        top_members,
        [*BREAKDOWN, "rank", "dim_name", "name", "subline", "status"],
        spend_text=formats.money("curr_spend"),
        share_text=formats.share("curr_share"),
        shift_text=formats.signed_points("share_chg_pp"),
        shift_class=formats.change_class("share_chg_pp", rules.move_pct),
        **rate_exprs,
    )

"""Country-level rollups: each segment's contribution to its country's change, and client-facing recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions import formats, wording
from adswing.functions.expressions import (
    case_by_label,
    concat_non_null,
    label_position,
    map_labels,
)
from adswing.functions.metrics import ratio
from adswing.functions.wording import render, render_if_not_null
from adswing.operators import advice
from adswing.operators.compare import period_columns, add_pct_change, comparison_columns
from adswing.operators.delivery import sum_subtotals
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.operators.segments import (
    is_triggered,
    compare_segment_periods,
    add_segment_cpi,
)
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.rules import Rules

CONTRIBUTION_COLUMNS = (
    *SEGMENT,
    "flagged",
    "country_prev_cpi",
    "country_curr_cpi",
    "dnu_points",
    "cpi_points",
)
_METRICS = ("dnu", "cpi")
_COMPARISON_COLUMNS = (*period_columns("spend"), *comparison_columns(*_METRICS))


def country_contribution(segment_sums: DataFrame, rules: Rules) -> DataFrame:
    """Return each segment with its country's metrics and its contributions, ``dnu_points`` and ``cpi_points``.

    Contributions sum to the country's percent changes. The CPI contribution is the change in the segment's DNU
    shortfall: expected new users at the country's previous CPI minus actual new users, as a percentage of country DNU.
    """
    comparison = look_up(
        compare_segment_periods(cast_decimals_to_double(segment_sums), rules),
        _aggregate_by_country(segment_sums),
        ["region"],
    )

    def dnu_shortfall_expr(prefix: str) -> str:
        expected_dnu = ratio(f"{prefix}_spend", "country_prev_cpi")
        return (
            f"{ratio(f'{expected_dnu} - {prefix}_dnu', f'country_{prefix}_dnu')} * 100"
        )

    return derive(
        comparison,
        flagged=is_triggered(rules),
        dnu_points=f"{ratio('curr_dnu - prev_dnu', 'country_prev_dnu')} * 100",
        cpi_points=f"{dnu_shortfall_expr('curr')} - {dnu_shortfall_expr('prev')}",
    )


def country_actions(
    assessed: DataFrame, flags: DataFrame, segment_sums: DataFrame, rules: Rules
) -> DataFrame:
    """Return each country's actions, grouped by target and ranked by priority, with the affected spend.

    ``flags`` must include ``position``. Conflicting recommendations for different segments are kept. ``monitor`` is
    kept only if it is the country's sole action.
    """
    flagged_spend = look_up(
        flags.select(*SEGMENT, "position"),
        segment_sums.select(*SEGMENT, "curr_spend"),
        SEGMENT,
    )
    grouped_actions = aggregate(
        look_up(advice.recommended_actions(assessed, rules), flagged_spend, SEGMENT),
        ["region", "action", "target"],
        segments="count(*)",
        first_os="min_by(os, position)",
        first_app_id="min_by(app_id, position)",
        segment_spend="sum(curr_spend)",
    )
    action_rank = label_position("action", [*advice.action_rules(rules), "monitor"])
    sort_order = [
        *build_sort_order(then=[action_rank]),
        *build_sort_order(largest=["segment_spend"], then=["target"]),
    ]
    ranked_actions = number_rows_per_group(
        grouped_actions, ["region"], sort_order, "priority"
    ).filter("action != 'monitor' OR priority = 1")
    return project(
        cast_decimals_to_double(
            look_up(ranked_actions, _aggregate_by_country(segment_sums), ["region"])
        ),
        [
            "region",
            "action",
            "target",
            "priority",
            "segments",
            "first_os",
            "first_app_id",
            "segment_spend",
        ],
        spend_share_pct=f"{ratio('segment_spend', 'country_curr_spend')} * 100",
    )


def worded_actions(actions: DataFrame, action_steps: DataFrame) -> DataFrame:
    """Add the ``step`` instruction and the full ``line_text`` to the output of :func:`country_actions`.

    A matching country-level step in ``action_steps`` overrides the default text.
    """
    default_step = case_by_label(
        "action",
        {
            code: render(template, dim_name="target")
            for code, template in wording.ACTIONS.items()
        },
    )
    actions_with_steps = derive(
        look_up(actions, action_steps, ["region", "action", "target"], "left"),
        step=f"nvl(step, {default_step})",
    )
    additional_segments = render_if_not_null(
        wording.ADDITIONAL_SEGMENTS, "nullif(segments - 1, 0)"
    )
    line_expr = render(
        wording.COUNTRY_ACTION,
        text="step",
        reach=concat_non_null(
            " ", wording.segment_label("first_os", "first_app_id"), additional_segments
        ),
        share=concat_non_null(
            "", render_if_not_null(wording.COUNTRY_SHARE, "spend_share_pct")
        ),
    )
    return derive(actions_with_steps, line_text=line_expr)


def country_summary(
    assessed: DataFrame, actions: DataFrame, segment_sums: DataFrame, rules: Rules
) -> DataFrame:
    """Summarize each country with a flagged segment in one row: its changes, top contributors and top actions.

    The cause and supporting metrics come from the top CPI contributor, provided that segment is flagged and its CPI
    moved in the same direction as the country's. ``actions`` is the output of :func:`worded_actions`.
    """

    def top_contributor_expr(metric: str) -> str:
        contribution = f"{metric}_points * sign(country_{metric}_chg_pct)"
        sort_key = f"IF({contribution} > 0, (-{contribution}, os, app_id IS NULL, app_id), NULL)"
        return f"min_by(struct(os, app_id, {metric}_points AS points), {sort_key})"

    countries = aggregate(
        country_contribution(segment_sums, rules),
        ["region"],
        flags="count_if(flagged)",
        **{column: f"any_value(country_{column})" for column in _COMPARISON_COLUMNS},
        **{f"{metric}_lead": top_contributor_expr(metric) for metric in _METRICS},
    )
    explanations = project(
        advice.primary_cause(assessed),
        [*SEGMENT, "cpi_cause"],
        way="sign(cpi_chg_pct)",
        figures=f"nullif({concat_non_null('. ', *advice.supporting_metric_sentences())}, '')",
    )
    steps = aggregate(
        actions.filter(f"priority <= {rules.max_country_steps}"),
        ["region"],
        steps="array_join(sort_array(collect_list((priority, step))).step, '; ')",
    )
    flagged = derive(
        countries.filter("flags > 0"),
        os="cpi_lead.os",
        app_id="cpi_lead.app_id",
        way="sign(cpi_chg_pct)",
    )
    enriched = look_up(
        look_up(flagged, explanations, [*SEGMENT, "way"], "left"), steps, ["region"]
    )
    contributor_exprs = {
        f"{metric}_{field}": f"{metric}_lead.{field}"
        for metric in _METRICS
        for field in ("os", "app_id", "points")
    }
    return project(
        derive(enriched, dnu_factor=advice.dominant_dnu_factor()),
        ["region", "flags", *_COMPARISON_COLUMNS, "dnu_factor", "cpi_cause"],
        **contributor_exprs,
        summary=formats.replace_line_breaks(_summary_expr()),
    )


def _aggregate_by_country(segment_sums: DataFrame) -> DataFrame:
    totals = cast_decimals_to_double(
        sum_subtotals(segment_sums, ["region"], period_columns(*FEED_MEASURES))
    )
    comparison = add_pct_change(add_segment_cpi(totals), _METRICS)
    return project(
        comparison,
        ["region"],
        **{f"country_{column}": column for column in _COMPARISON_COLUMNS},
    )


def _summary_expr() -> str:
    def render_change(metric: str) -> str:
        pct_text = render_if_not_null("({value:percent})", f"{metric}_chg_pct")
        return concat_non_null(
            " ",
            f"'{metric.upper()}'",
            wording.direction_verb(f"{metric}_chg_pct"),
            pct_text,
        )

    def render_contributor(metric: str) -> str:
        contributor = f"{metric}_lead"
        text = render(
            wording.LEAD_SEGMENT,
            of=contributor,
            segment=wording.segment_label(f"{contributor}.os", f"{contributor}.app_id"),
        )
        return f"IF({contributor} IS NOT NULL, {text}, NULL)"

    factor_text = f"IF(dnu_chg_pct != 0, 'driven mainly by ' || {map_labels('dnu_factor', wording.DNU_FACTORS)}, NULL)"
    cause_text = (
        f"'where the main cause is ' || {map_labels('cpi_cause', wording.CPI_CAUSES)}"
    )
    sentences = [
        f"{formats.named('region')} || ': ' || {concat_non_null(', ', render_change('dnu'), factor_text, render_contributor('dnu'))}",
        concat_non_null(
            ", ", render_change("cpi"), render_contributor("cpi"), cause_text
        ),
        "'For that segment: ' || figures",
        "'Next steps: ' || steps || '.'",
    ]
    return concat_non_null(". ", *sentences)

"""Process the platform's change log: match edits to members, grade findings and measure edit effects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.dates import between, between_utc, utc_date
from adswing.functions.expressions import (
    case_by_label,
    first_matching_label,
    literal,
    named_struct,
    filtered_array,
)
from adswing.functions.metrics import pct_change, ratio, total
from adswing.operators.delivery import (
    DETAIL_TYPES,
    MEMBER_KEYS,
    get_facts_with_campaign,
)
from adswing.operators.drivers import EXIT_TYPES
from adswing.operators.feeds import SEGMENT
from adswing.operators.members import BREAKDOWN
from adswing.periods import Periods
from adswing.relational.broadcasts import hint_shuffle_join
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.relational.sieve import bloom_prefilter
from adswing.rules import Rules
from adswing.session import materialize

TARGET_KEYS = (*BREAKDOWN, "dim_name")
EDIT_COLUMNS = (
    "edit_id",
    "edited_at",
    "object_type",
    "object_name",
    "field",
    "old_value",
    "new_value",
)
OBJECT_FIELD_KEYS = (*SEGMENT, "campaign_name", "object_type", "object_name", "field")
GRADES = ("confirmed", "likely", "correlated")

# Edit IDs are not chronological, so they only break ties between edits with the same timestamp.
_EDIT_SORT_KEY = "(edited_at, edit_id)"

# Statuses in which an object is expected to have no spend.
STOPPED_STATUSES_SQL = "('paused', 'blocked', 'removed')"


def intent_expr() -> str:
    """Build an expression for an edit's intended effect on delivery: ``up``, ``down``, or null if undetermined."""

    def amount_sort_key(column: str) -> str:
        # Compare by integer-part length, then lexicographically, to stay exact at any magnitude and precision.
        integer_part = f"trim(LEADING '0' FROM split_part({column}, '.', 1))"
        fractional_part = f"trim(TRAILING '0' FROM split_part({column}, '.', 2))"
        numeric_key = named_struct(
            size=f"length({integer_part})",
            digits=f"{integer_part} || {fractional_part}",
        )
        sentinel_keys = {"unlimited": named_struct(size=str(2**31 - 1), digits="''")}
        return case_by_label(
            column,
            sentinel_keys,
            rf"IF({column} RLIKE '^[0-9]+([.][0-9]+)?\\z', {numeric_key}, NULL)",
        )

    def exceeds(left: str, right: str) -> str:
        conditions = {
            "status": f"{left} = 'active' AND {right} IN {STOPPED_STATUSES_SQL}",
            "budget": f"{amount_sort_key(left)} > {amount_sort_key(right)}",
        }
        return case_by_label("field", conditions)

    return first_matching_label(
        {
            "up": exceeds("new_value", "old_value"),
            "down": exceeds("old_value", "new_value"),
        }
    )


def get_member_edits(edit_history: DataFrame, periods: Periods) -> DataFrame:
    """Return the deduplicated edits within the periods, keyed by the affected drill-down member.

    Ad groups have no drill-down, so their edits are attributed to the parent campaign.
    """
    period_edits = edit_history.filter(
        between_utc("edited_at", periods.prev_start, periods.curr_end)
    )
    member_edits = project(
        period_edits,
        ["region", "os", *EDIT_COLUMNS],
        app_id="string(app_id)",
        detail_type="IF(object_type = 'ad_group', 'campaign', object_type)",
        dim_name="IF(object_type = 'ad_group', campaign_name, object_name)",
        complete="field IS NOT NULL AND old_value IS NOT NULL AND new_value IS NOT NULL",
    )
    return member_edits.dropna(subset=TARGET_KEYS).distinct()


def logged_cuts(edits: DataFrame) -> DataFrame:
    """Count the :func:`get_member_edits` rows with ``down`` intent per target, omitting targets with none."""
    return aggregate(
        edits.filter(f"{intent_expr()} = 'down'"), TARGET_KEYS, logged_cuts="count(*)"
    )


def match_edits(details: DataFrame, edits: DataFrame) -> DataFrame:
    """Join edits to the drill-down members they affected, returning one row per member and edit."""
    matched_edits = look_up(
        edits, details.select(*BREAKDOWN, *MEMBER_KEYS), TARGET_KEYS
    )
    return matched_edits.select(*BREAKDOWN, *MEMBER_KEYS, *EDIT_COLUMNS, "complete")


def add_budget_changes(details: DataFrame, edits: DataFrame, rules: Rules) -> DataFrame:
    """Return the published campaigns with their logged budget changes. A spend change alone is only a signal."""
    budget_changes = aggregate(
        edits.filter("complete AND object_type = 'campaign' AND field = 'budget'"),
        TARGET_KEYS,
        budget_edits="count(*)",
        budget_from=f"min_by(old_value, {_EDIT_SORT_KEY})",
        budget_to=f"max_by(new_value, {_EDIT_SORT_KEY})",
        last_edited_at="max(edited_at)",
    )
    spend_change = pct_change("prev_spend", "curr_spend")
    finding_conditions = {
        "budget_changed": "budget_edits > 0",
        "scale_up_signal": f"prev_spend <= 0 OR {spend_change} >= {rules.move_pct}",
        "scale_down_signal": f"{spend_change} <= {-rules.move_pct}",
    }
    campaigns = details.filter("detail_type = 'campaign'").join(
        budget_changes, list(TARGET_KEYS), "left"
    )
    return derive(
        campaigns,
        budget_edits="coalesce(budget_edits, 0)",
        finding=first_matching_label(finding_conditions, "steady"),
    )


def get_budget_changes(details: DataFrame, edits: DataFrame, rules: Rules) -> DataFrame:
    """Return the findings from :func:`add_budget_changes` as a standalone table."""
    return add_budget_changes(details, edits, rules).selectExpr(
        *(*SEGMENT, "dim_name AS campaign_name", "dim_sub", "prev_spend", "curr_spend"),
        *("budget_edits", "finding", "budget_from", "budget_to", "last_edited_at"),
    )


def explode_findings(findings: DataFrame) -> DataFrame:
    """Return one row per driver or suspected exit, flagging whether its ``member`` moved with the segment."""
    columns_by_finding = {
        "driver": DETAIL_TYPES,
        "exit": [f"{exit_type}_exit" for exit_type in EXIT_TYPES],
    }
    candidate_findings = [
        (f"{column} IS NOT NULL", named_struct(finding=literal(finding), member=column))
        for finding, columns in columns_by_finding.items()
        for column in columns
    ]
    consistency_conditions = {
        "up": "finding = 'exit' OR member.cpi_chg_pct > 0",
        "down": "finding = 'exit' OR member.cpi_chg_pct < 0",
        "volume": "sign(member.curr_spend - member.prev_spend) * sign(dnu_chg_pct) > 0",
    }
    return project(
        findings.selectExpr(
            *SEGMENT,
            "mode",
            "dnu_chg_pct",
            f"inline({filtered_array(candidate_findings)})",
        ),
        [
            *SEGMENT,
            "mode",
            "finding",
            "member",
            *(f"member.{field}" for field in ("detail_type", *MEMBER_KEYS)),
        ],
        consistent=f"({case_by_label('mode', consistency_conditions)}) IS TRUE",
    )


def grade(has_log_evidence: str) -> str:
    """Build the grade expression for an :func:`explode_findings` row, given a predicate for change log evidence.

    ``confirmed`` requires log evidence and a member that moved with its segment. An exit whose cost is consistent
    with a CPI change is ``likely`` without log evidence. Everything else is ``correlated``.
    """
    grade_conditions = {
        "confirmed": f"consistent AND {has_log_evidence}",
        "likely": "finding = 'exit' AND mode != 'volume'",
    }
    return first_matching_label(grade_conditions, "correlated")


def evidence_grade(findings: DataFrame, edits: DataFrame) -> DataFrame:
    """Grade each driver and suspected exit, treating any complete log entry for its member as evidence."""
    edit_counts = aggregate(
        edits.filter("complete"), TARGET_KEYS, complete_edits="count(*)"
    )
    return project(
        explode_findings(findings)
        .join(edit_counts, list(TARGET_KEYS), "left")
        .fillna(0, ["complete_edits"]),
        [
            *SEGMENT,
            "finding",
            "detail_type",
            "dim_name",
            "complete_edits",
            "consistent",
        ],
        grade=grade("complete_edits > 0"),
    )


def edit_effect(
    edit_history: DataFrame, delivery_core: DataFrame, days: int
) -> DataFrame:
    """Compare each edited campaign's performance over the ``days`` before and after each edit.

    Dates are bucketed so that an edit's window spans at most two buckets, and the fact scan is filtered to those
    buckets. Both sides are reduced to one row per campaign and day, and the range join becomes an equi-join on the
    bucket. This avoids a Cartesian product of edits and facts for campaigns with many of both.
    """

    def date_bucket(date_column: str, offset_days: int = 0) -> str:
        return f"floor((unix_date({date_column}) + {offset_days}) / {2 * days + 1})"

    edit_date_keys = ["campaign_name", "edit_date"]
    edits = project(
        edit_history.dropna(subset=["edited_at", "campaign_name"]),
        ["edit_id", "campaign_name"],
        edit_date=utc_date("edited_at"),
    )
    edit_dates = materialize(edits.select(*edit_date_keys).distinct())
    buckets_expr = f"explode(sequence({date_bucket('edit_date', -days)}, {date_bucket('edit_date', days)}))"
    edit_buckets = project(edit_dates, edit_date_keys, stretch=buckets_expr)
    join_keys = ["campaign_name", "stretch"]
    date_bounds = aggregate(
        edit_dates,
        [],
        first=f"date_sub(min(edit_date), {days})",
        last=f"date_add(max(edit_date), {days})",
    )
    facts = derive(
        get_facts_with_campaign(delivery_core).filter(
            between("date_utc", *date_bounds.first())
        ),
        stretch=date_bucket("date_utc"),
    )
    daily_totals = aggregate(
        bloom_prefilter(facts, edit_buckets, join_keys),
        [*join_keys, "date_utc"],
        spend="sum(spend)",
        installs="sum(installs)",
    )
    window_rows = (
        hint_shuffle_join(edit_buckets)
        .join(daily_totals, join_keys)
        .filter(f"abs(datediff(date_utc, edit_date)) <= {days}")
    )

    window_conditions = {
        "before": "date_utc < edit_date",
        "after": "date_utc > edit_date",
    }
    agg_exprs = {
        f"{window}_days": f"count_if({condition})"
        for window, condition in window_conditions.items()
    }
    for measure in ("spend", "installs"):
        agg_exprs |= {
            f"{window}_{measure}": total(measure, condition)
            for window, condition in window_conditions.items()
        }
    window_totals = cast_decimals_to_double(
        aggregate(window_rows, edit_date_keys, **agg_exprs)
    )

    effects = look_up(
        edits.distinct(), hint_shuffle_join(window_totals), edit_date_keys, "left"
    ).fillna(0, list(agg_exprs))
    effects = derive(
        effects,
        **{
            f"{window}_cpi": ratio(f"{window}_spend", f"{window}_installs")
            for window in window_conditions
        },
    )
    return derive(effects, cpi_chg_pct=pct_change("before_cpi", "after_cpi"))


def get_setting_edits(edit_history: DataFrame) -> DataFrame:
    """Drop edits missing a timestamp, object or field, and deduplicate by ``edit_id``. Supports streaming input."""
    valid_edits = edit_history.dropna(
        subset=["edited_at", "object_type", "object_name", "field"]
    )
    return derive(valid_edits.dropDuplicates(["edit_id"]), app_id="string(app_id)")


def compute_edit_state(edit_history: DataFrame) -> DataFrame:
    """Return the initial and latest value of each edited field per object. Supports streaming input."""
    return aggregate(
        get_setting_edits(edit_history),
        OBJECT_FIELD_KEYS,
        edits="count(*)",
        initial_value=f"min_by(old_value, {_EDIT_SORT_KEY})",
        current_value=f"max_by(new_value, {_EDIT_SORT_KEY})",
        last_edit_id=f"max_by(edit_id, {_EDIT_SORT_KEY})",
        last_edited_at="max(edited_at)",
    )

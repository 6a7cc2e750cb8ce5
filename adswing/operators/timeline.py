"""Convert the edit log to validity intervals and audit whether objects kept spending while stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.dates import utc_date
from adswing.functions.expressions import first_matching_label, literal
from adswing.functions.metrics import total
from adswing.operators.delivery import (
    CAMPAIGN_OBJECT_KEYS,
    DETAIL_TYPES,
    sum_subtotals,
    aggregate_daily_members,
)
from adswing.operators.edits import (
    OBJECT_FIELD_KEYS,
    STOPPED_STATUSES_SQL,
    intent_expr,
    get_setting_edits,
)
from adswing.relational.frames import (
    aggregate,
    cast_decimals_to_double,
    derive,
    look_up,
    project,
)
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.session import materialize
from adswing.sources.tables import Tables

_STOP_COLUMNS = (
    "edit_id",
    "campaign_name",
    "object_type",
    "object_name",
    "valid_from",
    "valid_to",
)
_LEAK_COLUMNS = ("leaked_spend", "leaked_installs", "leak_days")


def setting_history(
    edit_history: DataFrame, versions_per_page: int = 4096
) -> DataFrame:
    """Build an SCD Type 2 history in which each edit is a ``version`` of its setting, valid until the next edit.

    ``broken_chain`` marks edits whose old value differs from the previous edit's new value, suggesting a missing log
    entry. Windows run over overlapping pages of versions, so no task sorts a heavily edited setting's entire history.
    """
    edit_order = build_sort_order(then=["edited_at", "edit_id"])
    versions = number_rows_per_group(
        get_setting_edits(edit_history), OBJECT_FIELD_KEYS, edit_order, "version"
    )
    curr_page, prev_page, next_page = (
        f"(version + {offset}) DIV {versions_per_page}" for offset in (0, -1, 1)
    )
    page_window = (
        f"OVER (PARTITION BY {', '.join(OBJECT_FIELD_KEYS)}, page ORDER BY version)"
    )
    history = derive(
        derive(versions, page=f"explode(sequence({prev_page}, {next_page}))"),
        valid_to=f"lead(edited_at) {page_window}",
        broken_chain=f"(old_value != lag(new_value) {page_window}) IS TRUE",
    )
    validity_columns = ("edited_at AS valid_from", "valid_to", "broken_chain")
    output_columns = [
        "edit_id",
        *OBJECT_FIELD_KEYS,
        "version",
        "old_value",
        "new_value",
        *validity_columns,
    ]
    return project(
        history.filter(f"page = {curr_page}"), output_columns, intent=intent_expr()
    )


def get_logged_stops(edits: DataFrame, **extra_columns: str) -> DataFrame:
    """Return the target object's ``CAMPAIGN_OBJECT_KEYS`` and any extra columns for each pause, block or removal."""
    types_sql = ", ".join(map(literal, DETAIL_TYPES))
    return project(
        edits.filter(
            f"field = 'status' AND new_value IN {STOPPED_STATUSES_SQL} AND object_type IN ({types_sql})"
        ),
        [],
        **extra_columns,
        campaign_name="IF(object_type = 'campaign', object_name, campaign_name)",
        detail_type="object_type",
        dim_name="object_name",
    )


def audit_stopped_spend(tables: Tables) -> DataFrame:
    """Return each logged pause, block and removal with the object's spend on full days when it should have been off.

    The verdict is ``leaking`` if any such day has positive spend, ``held`` if none does, and ``unmatched`` if the
    object has no delivery data. Stops with the same object and date range are evaluated once.
    """
    stops = get_logged_stops(
        setting_history(tables["edit_history"].filter("field = 'status'")),
        stop=f"struct({', '.join(_STOP_COLUMNS)})",
        stopped_on=utc_date("valid_from"),
        ended_on=utc_date("valid_to"),
    )
    stops = materialize(stops)
    interval_keys = [*CAMPAIGN_OBJECT_KEYS, "stopped_on", "ended_on"]
    daily = sum_subtotals(
        aggregate_daily_members(tables, stops),
        [*CAMPAIGN_OBJECT_KEYS, "date_utc"],
        ["spend", "installs"],
    )
    is_stopped = "date_utc > stopped_on AND (date_utc < ended_on OR ended_on IS NULL)"
    leaks = aggregate(
        look_up(stops.select(*interval_keys).distinct(), daily, CAMPAIGN_OBJECT_KEYS),
        interval_keys,
        leaked_spend=total("spend", is_stopped),
        leaked_installs=total("installs", is_stopped),
        leak_days=f"count_if({is_stopped} AND spend > 0)",
        last_leak_date=f"max(IF({is_stopped} AND spend > 0, date_utc, NULL))",
    )
    verdict = first_matching_label(
        {"leaking": "leak_days > 0", "held": "leak_days = 0"}, "unmatched"
    )
    audited = look_up(stops, cast_decimals_to_double(leaks), interval_keys, "left")
    return project(
        audited, ["stop.*", *_LEAK_COLUMNS, "last_leak_date"], verdict=verdict
    ).fillna(0, list(_LEAK_COLUMNS))

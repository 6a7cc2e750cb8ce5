"""Conform the advertiser's Android and iOS BI feeds to a common schema and check their freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from adswing.functions.dates import between
from adswing.functions.expressions import literal, named_struct
from adswing.functions.metrics import to_decimal
from adswing.operators.compare import tag_period
from adswing.periods import Periods
from adswing.relational.frames import aggregate, derive
from adswing.sources.schemas import IOS_DNU, IOS_SPEND

SEGMENT = ("region", "os", "app_id")
PLATFORMS = ("Android", "iOS")
FEED_MEASURES = ("spend", "dnu")


class StaleFeedsError(RuntimeError):
    """Raised when the region feeds do not yet cover the report's end date."""

    def __init__(self, latest_date: date | None, required_date: date) -> None:
        super().__init__(
            f"the BI region feeds reach {latest_date or 'no common date'}, "
            f"but the report needs them to reach {required_date}"
        )
        self.reached = latest_date
        self.needed = required_date


def conform_feed(
    feed: DataFrame, os: str, spend: str = "spend", dnu: str = "dnu"
) -> DataFrame:
    """Conform a platform's region or campaign feed to the common schema, casting measures to decimal for exact sums."""
    return feed.selectExpr(
        "region",
        f"{literal(os)} AS os",
        "string(app_id) AS app_id",
        "p_date",
        *(["campaign_name"] if "campaign_name" in feed.columns else []),
        f"{to_decimal(spend)} AS spend",
        f"{to_decimal(dnu)} AS dnu",
    )


def union_platform_feeds(android: DataFrame, ios: DataFrame) -> DataFrame:
    """Conform and union the Android and iOS feeds, keeping duplicates."""
    conformed_ios = conform_feed(ios, "iOS", IOS_SPEND, IOS_DNU)
    return conform_feed(android, "Android").unionByName(conformed_ios)


def drop_empty_measures(feed: DataFrame) -> DataFrame:
    """Drop rows where both spend and new users are null."""
    return feed.filter("spend IS NOT NULL OR dnu IS NOT NULL")


def segment_key(df: DataFrame) -> DataFrame:
    """Concatenate the segment columns into ``segment_key``, which is null if any of them is null."""
    return derive(df, segment_key="concat(region, '|', os, '|', app_id)")


def union_region_feeds(
    android: DataFrame, ios: DataFrame, periods: Periods
) -> DataFrame:
    """Union the region feeds, keeping rows within the periods that have at least one non-null measure."""
    return drop_empty_measures(
        tag_period(union_platform_feeds(android, ios), "p_date", periods)
    )


def union_campaign_feeds(
    android: DataFrame, ios: DataFrame, periods: Periods
) -> DataFrame:
    """Union the campaign feeds within the periods; ``active`` flags rows with a campaign name and positive spend."""
    tagged = tag_period(union_platform_feeds(android, ios), "p_date", periods)
    return derive(tagged, active="coalesce(campaign_name != '' AND spend > 0, false)")


def filter_active_campaigns(campaign_feed: DataFrame) -> DataFrame:
    """Keep daily rows with a campaign name and positive spend."""
    return campaign_feed.filter("active")


def get_campaign_links(campaign_feed: DataFrame) -> DataFrame:
    """Return the active daily rows that map a campaign to a segment with no null keys."""
    return filter_active_campaigns(campaign_feed).filter(
        "region IS NOT NULL AND app_id IS NOT NULL"
    )


def common_date(region_days: DataFrame) -> DataFrame:
    """Return one row with the earlier of the two platforms' latest dates, or null if either has no data."""
    return aggregate(region_days, [], common_date=_common_date_expr())


def compute_data_coverage(region_days: DataFrame, periods: Periods) -> DataFrame:
    """Return each platform's latest date and whether both feeds extend to the end of the current period.

    An empty feed still gets a row. Gaps show in ``days_present`` but don't fail the freshness check.
    """
    in_report_range = between("p_date", periods.prev_start, periods.curr_end)
    platform_structs = [
        named_struct(
            os=literal(os),
            latest_date=_latest_date_expr(os),
            days_present=f"count_if(os = {literal(os)} AND {in_report_range})",
        )
        for os in PLATFORMS
    ]
    dates = region_days.select("os", "p_date").distinct()
    coverage = aggregate(
        dates,
        [],
        feeds=f"array({', '.join(platform_structs)})",
        common_date=_common_date_expr(),
    )
    is_covered = f"coalesce(common_date >= {literal(periods.curr_end)}, false)"
    return coverage.selectExpr(
        "inline(feeds)", "common_date", f"{is_covered} AS covered"
    )


def get_latest_common_date(region_days: DataFrame) -> date | None:
    """Return the earlier of the two platforms' latest dates, or None if either has no data."""
    return common_date(region_days).first().common_date


def require_coverage(latest_date: date | None, periods: Periods) -> None:
    """Raise :class:`StaleFeedsError` if ``latest_date`` is None or precedes the end of the current period."""
    if latest_date is None or latest_date < periods.curr_end:
        raise StaleFeedsError(latest_date, periods.curr_end)


def check_freshness(region_days: DataFrame, periods: Periods) -> None:
    """Apply :func:`require_coverage` to one run. The full history is scanned only to report how stale the feeds are."""
    if (
        get_latest_common_date(
            region_days.filter(f"p_date >= {literal(periods.curr_end)}")
        )
        is None
    ):
        require_coverage(get_latest_common_date(region_days), periods)


def _latest_date_expr(os: str) -> str:
    return f"max(IF(os = {literal(os)}, p_date, NULL))"


def _common_date_expr() -> str:
    latest_date_exprs = [_latest_date_expr(os) for os in PLATFORMS]
    all_present = " AND ".join(f"{expr} IS NOT NULL" for expr in latest_date_exprs)
    return f"IF({all_present}, least({', '.join(latest_date_exprs)}), NULL)"

"""Queries for cohort campaigns and their creatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import cohort, snapshots, themes
from adswing.plans.cohort import CohortMetrics, compute_cohort_metrics
from adswing.queries.settings import DEFAULTS, Settings
from adswing.relational.frames import cast_decimals_to_double
from adswing.sources.schemas import CAMPAIGN_FEEDS
from adswing.sources.tables import TableFolder


def cohort_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify cohort campaigns by name and classify them as test or reuse."""
    tables = TableFolder(spark, data_dir)
    android_df, ios_df = (tables[name] for name in CAMPAIGN_FEEDS)
    return cohort.cohort_campaigns(
        android_df, ios_df, tables["delivery_core"], settings.tokens
    )


def cohort_cpi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cohort campaign's weekly cost per new user by country, with the spend source used."""
    return cast_decimals_to_double(
        _load_cohort_metrics(spark, data_dir, settings).campaigns
    ).selectExpr(
        *("region", "campaign_name", "period_tag AS week_tag", "cohort_group"),
        *("bi_spend", "delivery_spend", "spend", "dnu", "cpi", "cpi_source"),
    )


def country_cpi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's weekly DNU and cost per new user as the baseline for the cohort."""
    return cast_decimals_to_double(
        _load_cohort_metrics(spark, data_dir, settings).countries
    ).selectExpr(
        "region",
        "period_tag AS week_tag",
        "bi_spend",
        "delivery_spend",
        "dnu",
        "cpi",
        "cpi_source",
    )


def cohort_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weekly spend, DNU and cost for the test group, the reuse group and the whole cohort."""
    return cohort.cohort_overview(
        _load_cohort_metrics(spark, data_dir, settings).campaigns
    )


def cohort_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cohort's DNU, share, spend and cost per country, with week-over-week changes."""
    return cohort.cohort_by_country(
        *_load_cohort_metrics(spark, data_dir, settings, store=True)
    )


def cohort_by_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List test and reuse campaigns separately, with their cost and a recommendation to scale or adjust."""
    return cohort.cohort_by_campaign(
        *_load_cohort_metrics(spark, data_dir, settings, store=True)
    )


def latest_creative_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest creative snapshot as of the end of the reporting week and as of the run date."""
    snapshots_df = TableFolder(spark, data_dir)["creative_snapshot"]
    week_end_snapshot_df = snapshots.get_latest_creative_snapshot(
        snapshots_df, settings.weeks.curr_end
    )
    return week_end_snapshot_df.unionByName(
        snapshots.get_latest_creative_snapshot(snapshots_df, settings.run_date)
    )


def top_creatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top cohort creatives by spend in the latest snapshot as of the run date."""
    snapshots_df = TableFolder(spark, data_dir)["creative_snapshot"]
    latest_snapshot_df = snapshots.get_latest_creative_snapshot(
        snapshots_df, settings.run_date
    )
    return snapshots.top_creatives(latest_snapshot_df, settings.tokens, settings.rules)


def creative_review_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List active cohort creatives whose image or video has not been reviewed, ranked by spend."""
    snapshots_df = TableFolder(spark, data_dir)["creative_snapshot"]
    return snapshots.build_creative_review_queue(
        snapshots_df, settings.run_date, settings.tokens
    )


def creative_theme_from_name(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each creative's theme from its group name and include its review, if any."""
    return themes.creative_theme_from_name(
        TableFolder(spark, data_dir)["creative_snapshot"]
    )


def _load_cohort_metrics(
    spark: SparkSession, data_dir: str, settings: Settings, store: bool = False
) -> CohortMetrics:
    return compute_cohort_metrics(
        TableFolder(spark, data_dir, settings.weeks),
        settings.weeks,
        settings.tokens,
        store,
    )

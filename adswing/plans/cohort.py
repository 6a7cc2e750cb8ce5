"""The weekly report on the cohort campaigns: countries, campaigns and top creatives."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import cohort, snapshots
from adswing.operators.delivery import scan_delivery_facts
from adswing.operators.feeds import union_campaign_feeds, union_region_feeds
from adswing.periods import Periods
from adswing.relational.frames import project
from adswing.rules import CohortTokens, Rules
from adswing.session import materialize
from adswing.sources.reports import ReportRun, ReportStore
from adswing.sources.schemas import CAMPAIGN_FEEDS, REGION_FEEDS
from adswing.sources.tables import Tables, open_tables, read_validated_tables

REPORT_NAME = "cohort"
INPUT_TABLES = (*REGION_FEEDS, *CAMPAIGN_FEEDS, "delivery_core", "creative_snapshot")

log = logging.getLogger(__name__)


class CohortMetrics(NamedTuple):
    """Inputs to the cohort report tables: weekly metrics for cohort campaigns and for entire countries."""

    campaigns: DataFrame
    countries: DataFrame


def compute_cohort_metrics(
    tables: Tables, weeks: Periods, tokens: CohortTokens, store: bool = False
) -> CohortMetrics:
    """Compute metrics for both weeks. ``store`` materializes the input both results share, avoiding a second scan."""
    region_feed = union_region_feeds(*open_tables(tables, REGION_FEEDS), weeks)
    campaign_feed = union_campaign_feeds(*open_tables(tables, CAMPAIGN_FEEDS), weeks)
    campaigns = cohort.aggregate_campaign_weeks(
        campaign_feed, scan_delivery_facts(tables["delivery_core"], weeks)
    )
    if store:
        campaigns = materialize(campaigns)
    return CohortMetrics(
        cohort.cohort_cpi(campaigns, tokens), cohort.country_cpi(region_feed, campaigns)
    )


def run_cohort_report(
    spark: SparkSession,
    source: str | Tables,
    output_dir: str,
    run_date: date,
    tokens: CohortTokens = CohortTokens(),
    rules: Rules = Rules(),
    generated: datetime | None = None,
) -> ReportRun:
    """Publish the cohort report for the last full week before ``run_date``, replacing only that week's run.

    Creatives come from the latest snapshot as of ``run_date`` and keep that snapshot's date.
    """
    weeks = Periods.weeks_before(run_date)
    tables = read_validated_tables(spark, source, INPUT_TABLES, weeks)
    campaigns, countries = compute_cohort_metrics(tables, weeks, tokens, store=True)
    snapshot = snapshots.get_latest_creative_snapshot(
        tables["creative_snapshot"], run_date
    )
    outputs = {
        "countries": cohort.cohort_by_country(campaigns, countries),
        "campaigns": cohort.cohort_by_campaign(campaigns, countries),
        "creatives": snapshots.top_creatives(snapshot, tokens, rules),
    }
    report = ReportStore(spark, output_dir, REPORT_NAME).publish(
        weeks, outputs, generated
    )
    log.info("stored %s", report.folder)
    return report


def build_cohort_digest(report: ReportRun) -> DataFrame:
    """Union the tables of a published report, labeling each row with the as-of date of its metrics."""

    def build_weekly_section(
        table_name: str, section_expr: str, name_expr: str
    ) -> DataFrame:
        return project(
            report.table(table_name),
            [f"{section_expr} AS section", "position", "region"],
            name=name_expr,
            spend="curr_spend",
            cpi="curr_cpi",
            cpi_chg_pct="cpi_chg_pct",
            figure_date="curr_end",
            partial_day="false",
        )

    creatives = project(
        report.table("creatives"),
        ["position", "spend", "cpi", "partial_day"],
        section="'creative'",
        name="creative_id",
        figure_date="snapshot_date",
    )
    return (
        build_weekly_section("countries", "'country'", "string(NULL)")
        .unionByName(build_weekly_section("campaigns", "cohort_group", "campaign_name"))
        .unionByName(creatives, allowMissingColumns=True)
    )

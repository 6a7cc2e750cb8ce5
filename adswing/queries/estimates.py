"""Queries that estimate metrics not captured by the top drill-down members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import estimates
from adswing.operators.delivery import scan_delivery_facts
from adswing.queries.feeds import conform_feed
from adswing.queries.settings import DEFAULTS, Settings


def approx_bundle_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approximate distinct count of publisher apps for each flagged segment."""
    run = settings.attribution(spark, data_dir, kinds=["bundle"])
    facts_df = scan_delivery_facts(run.tables["delivery_publisher"], run.periods)
    return estimates.approx_bundle_reach(facts_df, run.measured_bridge)


def approx_cpm_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and 90th-percentile publisher CPM per campaign and period."""
    facts_df = scan_delivery_facts(
        settings.tables(spark, data_dir)["delivery_publisher"], settings.periods
    )
    return estimates.estimate_cpm_quantiles(facts_df)


def spend_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the elasticity of DNU with respect to spend for each segment."""
    return estimates.fit_spend_elasticity(conform_feed(spark, data_dir), settings.rules)


def expected_bundle_installs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each publisher app's current installs with those expected from historical install rates."""
    facts_df = settings.tables(spark, data_dir)["delivery_publisher"]
    return estimates.estimate_bundle_installs(facts_df, settings.periods)

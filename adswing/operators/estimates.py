"""Sketches and lightweight models for long-tail data, all built from mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.functions.dates import between
from adswing.functions.expressions import literal
from adswing.functions.metrics import per_thousand, ratio, total
from adswing.operators.bridge import MeasuredBridge
from adswing.operators.compare import PERIOD_PREFIXES
from adswing.operators.delivery import get_facts_with_campaign
from adswing.operators.feeds import SEGMENT
from adswing.periods import Periods
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.rules import Rules
from adswing.session import materialize

# 2^13 registers give a standard error of 1.2% in at most 8 KB. Small sets are counted exactly.
HLL_PRECISION = 13
# Limits the quantile rank error to 0.1% of the row count.
QUANTILE_ACCURACY = 1000
# Prior strength as an install pseudo-count: weights the broader estimate against a group's own history.
PRIOR_INSTALLS = 10


def approx_bundle_reach(
    publisher_facts: DataFrame, bridge: MeasuredBridge
) -> DataFrame:
    """Estimate each segment's distinct publisher apps with spend, per period and across both periods.

    HLL sketches are built once per campaign. Only the sketches fan out to the segments that share the campaign.
    """
    bundle_facts = derive(
        bridge.prune(publisher_facts), bundle="publisher.app_market_bundle"
    )
    sketch_exprs = {
        prefix: f"hll_sketch_agg(IF(period_tag = '{tag}', bundle, NULL), {HLL_PRECISION})"
        for prefix, tag in PERIOD_PREFIXES.items()
    }
    campaign_sketches = aggregate(
        bundle_facts.filter("spend > 0 AND bundle != ''"),
        ["campaign_name"],
        **sketch_exprs,
    )
    union_exprs = {prefix: f"hll_union_agg({prefix})" for prefix in PERIOD_PREFIXES}
    return project(
        aggregate(bridge.credit(campaign_sketches), SEGMENT, **union_exprs),
        SEGMENT,
        prev_bundles="hll_sketch_estimate(prev)",
        curr_bundles="hll_sketch_estimate(curr)",
        all_bundles="hll_sketch_estimate(hll_union(prev, curr))",
    )


def estimate_cpm_quantiles(publisher_facts: DataFrame) -> DataFrame:
    """Estimate the median and p90 CPM per campaign and period. A broad price increase raises both."""
    cpm_expr = per_thousand("spend", "impressions")
    group_keys = ["campaign_name", "period_tag"]
    campaign_quantiles = aggregate(
        publisher_facts.filter("spend > 0 AND impressions > 0"),
        group_keys,
        fact_rows="count(*)",
        prices=f"percentile_approx({cpm_expr}, array(0.5, 0.9), {QUANTILE_ACCURACY})",
    )
    return project(
        campaign_quantiles,
        [*group_keys, "fact_rows"],
        cpm_p50="prices[0]",
        cpm_p90="prices[1]",
    )


def fit_spend_elasticity(region_days: DataFrame, rules: Rules) -> DataFrame:
    """Fit a least-squares regression of ln(new users) on ln(spend) over each segment's full daily history.

    An elasticity below 1 means that each additional user costs more.
    """
    dated_rows = region_days.filter("p_date IS NOT NULL")
    daily_totals = aggregate(
        dated_rows, [*SEGMENT, "p_date"], spend="sum(spend)", dnu="sum(dnu)"
    )

    def coefficient_expr(regression_expr: str, if_constant_dnu: str) -> str:
        # Detect a constant series from the exact sums, as its floating-point variance may not be exactly 0.
        return (
            "CASE WHEN min(spend) = max(spend) THEN NULL "
            f"WHEN min(dnu) = max(dnu) THEN {if_constant_dnu} ELSE {regression_expr} END"
        )

    fits = aggregate(
        derive(
            daily_totals.filter("spend > 0 AND dnu > 0"), x="ln(spend)", y="ln(dnu)"
        ),
        SEGMENT,
        usable_days="count(*)",
        elasticity=coefficient_expr("regr_slope(y, x)", if_constant_dnu="0"),
        intercept=coefficient_expr("regr_intercept(y, x)", if_constant_dnu="min(y)"),
    )
    return fits.filter(f"usable_days >= {rules.min_fit_days}")


def estimate_bundle_installs(
    delivery_publisher: DataFrame, periods: Periods
) -> DataFrame:
    """Estimate each publisher app's expected installs in the current period from earlier history.

    The global install rate is adjusted three times: by campaign, by app across all campaigns, and by
    campaign-app pair. Each factor is the ratio of historical installs to those expected so far,
    shrunk towards 1 when counts are low, so small and new apps rely on the pooled estimate.
    """
    history_filter = f"date_utc < {literal(periods.curr_start)} AND impressions > 0 AND installs >= 0"
    current_filter = between("date_utc", periods.curr_start, periods.curr_end)
    facts = get_facts_with_campaign(delivery_publisher, "bundle").filter(
        f"date_utc <= {literal(periods.curr_end)}"
    )
    campaign_bundle_totals = materialize(
        aggregate(
            facts,
            ["campaign_name", "bundle"],
            shown=total("impressions", history_filter),
            won=total("installs", history_filter),
            curr_impressions=total("impressions", current_filter),
            curr_installs=total("installs", current_filter),
        )
    )

    def smoothed_ratio(observed: str, expected: str) -> str:
        return f"({observed} + {PRIOR_INSTALLS}) / ({expected} + {PRIOR_INSTALLS})"

    global_rate = (
        aggregate(campaign_bundle_totals, [], rate=ratio("sum(won)", "sum(shown)"))
        .first()
        .rate
    )
    with_rates = campaign_bundle_totals.withColumn("rate", F.lit(global_rate or 0.0))
    # Sum as decimals so that predictions are bit-for-bit reproducible across runs.
    expected_installs_expr = "double(sum(CAST(shown * rate AS DECIMAL(38, 6))))"
    for key in ("campaign_name", "bundle"):
        factors = aggregate(
            with_rates, [key], factor=smoothed_ratio("sum(won)", expected_installs_expr)
        )
        with_rates = derive(
            look_up(with_rates, factors, [key]), rate="rate * factor"
        ).drop("factor")
    return project(
        with_rates.filter("curr_impressions > 0"),
        ["campaign_name", "bundle", "curr_impressions", "curr_installs"],
        expected_installs=f"curr_impressions * rate * {smoothed_ratio('won', 'shown * rate')}",
    )

"""Fuzzy-match campaign names that differ between BI and delivery, leaving their spend out of the drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.relational.broadcasts import measured
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.relational.similarity import edit_distance_join
from adswing.session import materialize
from adswing.sources.schemas import CAMPAIGN_FEEDS, DELIVERY_FACTS
from adswing.sources.tables import Tables


def campaign_link_candidates(audit: DataFrame, max_edits: int) -> DataFrame:
    """For each unmatched campaign name, rank the other source's names within an edit distance of ``max_edits``.

    ``audit`` is the output of :func:`adswing.operators.audits.audit_campaign_matches`. ``distance`` ignores case and
    surrounding spaces. ``rank`` orders candidates by distance, breaking ties by highest delivery spend.
    """
    normalized = materialize(
        derive(audit, spelling="lower(trim(campaign_name))").filter("spelling != ''")
    )
    unmatched = project(
        normalized.filter("status IN ('bi_only', 'delivery_only')"),
        ["campaign_name", "status"],
        unmatched_spend="bi_spend + delivery_spend",
        left_text="spelling",
    )
    candidates = project(
        normalized,
        ["delivery_spend"],
        candidate="campaign_name",
        its_status="status",
        right_text="spelling",
    )
    matches = edit_distance_join(
        unmatched.select("left_text"), candidates.select("right_text"), max_edits
    )
    pairs = look_up(
        look_up(matches, unmatched, ["left_text"]), candidates, ["right_text"]
    ).filter("status != its_status")
    sort_order = [
        *build_sort_order(then=["distance"]),
        *build_sort_order(largest=["delivery_spend"], then=["candidate"]),
    ]
    ranked = number_rows_per_group(pairs, ["campaign_name"], sort_order, "rank")
    return ranked.select(
        "campaign_name", "candidate", "status", "distance", "rank", "unmatched_spend"
    )


def filter_unambiguous_links(candidates: DataFrame) -> DataFrame:
    """Keep links that need no review: names with exactly one candidate differing only in case or surrounding spaces."""
    exact_matches = candidates.filter("distance = 0")
    match_counts = aggregate(
        exact_matches,
        ["campaign_name", "status"],
        candidate="min(candidate)",
        choices="count(*)",
    )
    return match_counts.filter("choices = 1").drop("choices")


def relink(tables: Tables, links: DataFrame) -> Tables:
    """Return the tables with each ``campaign_name`` in the accepted links replaced by its ``candidate``.

    If a name has several accepted candidates, the one that sorts first is used. Delivery renames also apply to the
    targets of BI renames, so two names linked to each other both resolve to the BI name.
    """
    links = materialize(
        aggregate(links, ["campaign_name", "status"], candidate="min(candidate)")
    )
    delivery_mapping = project(
        links.filter("status = 'delivery_only'"),
        [],
        _old="campaign_name",
        _new="candidate",
    )
    bi_links = links.filter("status = 'bi_only'").join(
        delivery_mapping, F.expr("candidate = _old"), "left"
    )
    delivery_mapping, bi_mapping = measured(delivery_mapping), measured(
        project(bi_links, [], _old="campaign_name", _new="nvl(_new, candidate)")
    )

    def rename_campaigns(table_name: str, table: DataFrame) -> DataFrame:
        if table_name in CAMPAIGN_FEEDS:
            joined = table.join(bi_mapping, F.expr("campaign_name = _old"), "left")
            table = derive(joined, campaign_name="nvl(_new, campaign_name)")
        elif table_name in DELIVERY_FACTS:
            campaign = F.col("campaign").withField(
                "title", F.expr("nvl(_new, campaign.title)")
            )
            table = table.join(
                delivery_mapping, F.expr("campaign.title = _old"), "left"
            ).withColumn("campaign", campaign)
        return table.drop("_old", "_new")

    return {
        table_name: rename_campaigns(table_name, table)
        for table_name, table in tables.items()
    }

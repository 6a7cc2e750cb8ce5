"""Bridge table between delivery facts and segments. Campaign name is the only join key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.functions.expressions import concat_non_null
from adswing.functions.metrics import total
from adswing.operators.feeds import SEGMENT, get_campaign_links
from adswing.relational.frames import aggregate, many_to_many_join, look_up
from adswing.relational.sieve import bloom_prefilter
from adswing.session import materialize

# Broadcast threshold for a bridge, whose size is estimated as its string bytes plus one hash table entry per row.
MAX_BROADCAST_BYTES = 32 * 2**20
HASH_ENTRY_BYTES = 64

# Below this many segments per campaign, the join fan-out is roughly offset by pre-aggregating the daily rows.
HIGH_FANOUT_THRESHOLD = 32


def build_campaign_bridge(segments: DataFrame, campaign_feed: DataFrame) -> DataFrame:
    """Return the distinct segment and campaign pairs with spend in the given segments."""
    links = (
        get_campaign_links(campaign_feed).select(*SEGMENT, "campaign_name").distinct()
    )
    return look_up(links, segments.select(*SEGMENT), SEGMENT)


def build_top_campaign_bridge(
    top_segments: DataFrame, campaign_feed: DataFrame
) -> DataFrame:
    """Build the bridge for the top segments. Their count is bounded, so they can be broadcast to filter the feed scan."""
    daily_links = look_up(
        get_campaign_links(campaign_feed),
        F.broadcast(top_segments.select(*SEGMENT)),
        SEGMENT,
    )
    return daily_links.select(*SEGMENT, "campaign_name").distinct()


def attach_segments(campaign_totals: DataFrame, bridge: DataFrame) -> DataFrame:
    """Attribute each campaign's full totals to every segment it is linked to.

    Delivery facts have no segment key, so the results must not be summed across segments.
    """
    return look_up(campaign_totals, bridge, ["campaign_name"])


@dataclass(frozen=True)
class MeasuredBridge:
    """A materialized bridge table with the statistics used to choose a join strategy."""

    links: DataFrame
    fits_broadcast: bool
    shares_widely: bool

    def prune(self, facts: DataFrame) -> DataFrame:
        """Filter out facts of unmatched campaigns during the scan. :meth:`credit` drops Bloom filter false positives."""
        if self.fits_broadcast:
            return facts.join(
                F.broadcast(self.links.select("campaign_name")),
                "campaign_name",
                "left_semi",
            )
        return bloom_prefilter(facts, self.links, ["campaign_name"])

    def credit(self, campaign_totals: DataFrame, stored: bool = False) -> DataFrame:
        """Attribute totals to segments like :func:`attach_segments`, choosing the join strategy from the statistics.

        A salted join reads the totals twice, so they are materialized first. Set ``stored`` if they already are.
        """
        if self.fits_broadcast:
            return attach_segments(campaign_totals, F.broadcast(self.links))
        if self.shares_widely:
            totals = campaign_totals if stored else materialize(campaign_totals)
            return many_to_many_join(self.links, totals, ["campaign_name"]).select(
                *totals.columns, *SEGMENT
            )
        return attach_segments(campaign_totals, self.links)


def profile_bridge(
    bridge: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> MeasuredBridge:
    """Materialize a bridge and compute its estimated size and maximum fan-out per campaign."""
    links = materialize(bridge)
    link_bytes = (
        f"octet_length({concat_non_null('', *links.columns)}) + {HASH_ENTRY_BYTES}"
    )
    campaign_stats = aggregate(
        links, ["campaign_name"], segments="count(*)", size=f"sum({link_bytes})"
    )
    stats = aggregate(
        campaign_stats, [], size=total("size"), widest="coalesce(max(segments), 0)"
    ).first()
    return MeasuredBridge(
        links, stats.size <= max_bytes, stats.widest >= HIGH_FANOUT_THRESHOLD
    )

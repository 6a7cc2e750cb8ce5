"""Aggregate delivery by segment and dimension member across all of a segment's campaigns.

A campaign shared by S segments and served in M publisher apps fans out to S * M rows, although a report needs
only each segment's top members and totals. :class:`PooledMembers` computes those exactly in O(S + M).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.operators.bridge import MeasuredBridge
from adswing.operators.compare import PERIOD_PREFIXES
from adswing.operators.delivery import MEMBER_KEYS, PERIOD_SUM_COLUMNS, sum_subtotals
from adswing.operators.feeds import SEGMENT
from adswing.relational.frames import (
    aggregate,
    derive,
    many_to_many_join,
    look_up,
    project,
)
from adswing.relational.ranking import (
    number_rows_per_group,
    build_sort_order,
    top_n_per_group,
)
from adswing.rules import Rules
from adswing.session import materialize

BREAKDOWN = (*SEGMENT, "detail_type")
SEGMENT_MEMBER = (*BREAKDOWN, *MEMBER_KEYS)
SPEND_TOTALS = {f"{period}_total": f"{period}_spend" for period in PERIOD_PREFIXES}

# Pool a campaign if its fan-out would add at least this fraction of the row count of all campaigns.
POOLING_FROM = 0.25
# A pool ID is a bitmask with one bit per campaign. Campaigns beyond this limit are attributed without pooling.
MAX_POOLED_CAMPAIGNS = 64

# Use the larger of the two periods' spend so that members that stopped spending are still reported.
_SIZE = "greatest(prev_spend, curr_spend)"
_POOL_KIND = ("pool", "detail_type")


def member_pivot(credited: DataFrame) -> DataFrame:
    """Compute exact sums for both periods per segment and member, across all of the segment's campaigns."""
    return sum_subtotals(credited, SEGMENT_MEMBER)


def material_members(members: DataFrame, rules: Rules) -> DataFrame:
    """Keep members that meet the minimum spend in either period. Shares are computed over these members only."""
    return members.filter(f"{_SIZE} >= {rules.min_member_spend}")


def rank_members(members: DataFrame) -> DataFrame:
    """Add each member's ``rank`` and the total spend of its breakdown."""
    return number_rows_per_group(
        members, BREAKDOWN, _order_by_size(), "rank", SPEND_TOTALS
    )


def select_top_members(
    members: DataFrame, rules: Rules, totals: Mapping[str, str] = SPEND_TOTALS
) -> DataFrame:
    """Return each breakdown's top members with their ``rank`` and the total spend of all its members."""
    return top_n_per_group(
        members, BREAKDOWN, _order_by_size(), rules.members_kept, totals
    )


@dataclass(frozen=True)
class Members:
    """Members that meet the minimum spend in a bridge's segments. Materialize the subtotals if fan-out is high."""

    subtotals: DataFrame
    bridge: MeasuredBridge
    rules: Rules

    def rows(self) -> DataFrame:
        """Return one row per segment and member that meets the minimum spend."""
        return material_members(
            member_pivot(self.bridge.credit(self.subtotals, stored=True)), self.rules
        )

    def leaders(self) -> DataFrame:
        """Return each breakdown's top members; see :func:`select_top_members`."""
        return select_top_members(self.rows(), self.rules)

    def sums(self, exprs: Mapping[str, str]) -> DataFrame:
        """Return the ``members`` count and the sum of each expression per breakdown.

        Expressions must be integer or decimal so that sums are order-independent and identical with or without pooling.
        """
        return _sum_terms(self.rows(), BREAKDOWN, {"members": "1L", **exprs})


@dataclass(frozen=True)
class PooledMembers(Members):
    """Compute the same results as :class:`Members` without fanning out the ``pooled`` campaigns to every segment.

    Segments that run the same pooled campaigns form a pool, whose *common* members are aggregated
    once. A segment overrides its pool's values only for members that appear in its unpooled campaigns.
    """

    pooled: Sequence[str]

    def __post_init__(self) -> None:
        if not 1 <= len(self.pooled) <= MAX_POOLED_CAMPAIGNS:
            raise ValueError(
                f"between 1 and {MAX_POOLED_CAMPAIGNS} campaigns can be pooled"
            )

    def rows(self) -> DataFrame:
        return self._with_touched(
            many_to_many_join(
                self._pools, material_members(self._common, self.rules), ["pool"]
            )
        )

    def leaders(self) -> DataFrame:
        top_members = select_top_members(
            self._with_touched(self._pool_leaders()), self.rules, totals={}
        )
        return top_members.join(
            self.sums(SPEND_TOTALS).drop("members"), list(BREAKDOWN)
        )

    def sums(self, exprs: Mapping[str, str]) -> DataFrame:
        # Start from the pool's sums, subtract the pool's values for overridden members, then add the overrides.
        exprs = {"members": "1L", **exprs}
        negated_exprs = {name: f"-({expr})" for name, expr in exprs.items()}
        overridden = self._touched.select(*BREAKDOWN, "common.*")
        pool_sums = _sum_terms(
            material_members(self._common, self.rules), _POOL_KIND, exprs
        )
        parts = [
            look_up(self._pools, pool_sums, ["pool"]).drop("pool"),
            project(
                material_members(overridden, self.rules), BREAKDOWN, **negated_exprs
            ),
            project(material_members(self._touched, self.rules), BREAKDOWN, **exprs),
        ]
        return sum_subtotals(
            reduce(DataFrame.unionByName, parts), BREAKDOWN, list(exprs)
        ).filter("members > 0")

    def _with_touched(self, inherited: DataFrame) -> DataFrame:
        """Upsert each segment's overrides into the members it inherits from its pool."""
        columns = (*SEGMENT_MEMBER, *PERIOD_SUM_COLUMNS)
        unchanged = look_up(
            inherited,
            self._touched.select(*SEGMENT_MEMBER),
            SEGMENT_MEMBER,
            "left_anti",
        )
        return unchanged.select(*columns).unionByName(
            material_members(self._touched, self.rules).select(*columns)
        )

    def _pool_leaders(self) -> DataFrame:
        """Return the pool members that could rank in each segment's top N without an override.

        Such a member moves up only when negative spend reduces a higher-ranked member, so it is enough
        to read one extra rank from the pool for each member whose spend decreased.
        """
        decreased = self._touched.filter(
            f"{_SIZE} < greatest(common.prev_spend, common.curr_spend)"
        )
        breakdowns = look_up(
            self._pools, self._common.select(*_POOL_KIND).distinct(), ["pool"]
        )
        decrease_counts = breakdowns.join(
            aggregate(decreased, BREAKDOWN, shrunk="count(*)"), list(BREAKDOWN), "left"
        )
        max_rank = f"{self.rules.members_kept} + int(coalesce(shrunk, 0))"
        candidate_ranks = project(
            decrease_counts,
            [*BREAKDOWN, "pool"],
            rank=f"explode(sequence(1, {max_rank}))",
        )
        ranked = number_rows_per_group(
            material_members(self._common, self.rules),
            _POOL_KIND,
            _order_by_size(),
            "rank",
        )
        return look_up(candidate_ranks, ranked, [*_POOL_KIND, "rank"])

    @cached_property
    def _is_pooled(self) -> Column:
        return F.col("campaign_name").isin(list(self.pooled))

    @cached_property
    def _pools(self) -> DataFrame:
        """The ``pool`` bitmask of each segment that runs a pooled campaign."""
        position = F.array_position(F.lit(list(self.pooled)), F.col("campaign_name"))
        pooled_links = self.bridge.links.filter(self._is_pooled).withColumn(
            "place", position
        )
        return aggregate(
            pooled_links, SEGMENT, pool="bit_or(shiftleft(1L, int(place) - 1))"
        )

    @cached_property
    def _common(self) -> DataFrame:
        """Member totals per pool, aggregated from pooled campaigns only."""
        pooled_links = self.bridge.links.filter(self._is_pooled).join(
            self._pools, list(SEGMENT)
        )
        pool_campaigns = pooled_links.select("pool", "campaign_name").distinct()
        credited = many_to_many_join(
            self.subtotals.filter(self._is_pooled), pool_campaigns, ["campaign_name"]
        )
        return materialize(sum_subtotals(credited, [*_POOL_KIND, *MEMBER_KEYS]))

    @cached_property
    def _touched(self) -> DataFrame:
        """Segment overrides: full totals for members of unpooled campaigns, with the pool's contribution in ``common``."""
        unpooled = member_pivot(
            self.bridge.credit(self.subtotals.filter(~self._is_pooled), stored=True)
        )
        join_keys = [*_POOL_KIND, *MEMBER_KEYS]
        common = project(
            self._common, join_keys, common=f"struct({', '.join(PERIOD_SUM_COLUMNS)})"
        )
        joined = look_up(
            look_up(unpooled, self._pools, SEGMENT, "left"), common, join_keys, "left"
        )
        total_exprs = {
            column: f"{column} + coalesce(common.{column}, 0)"
            for column in PERIOD_SUM_COLUMNS
        }
        return materialize(derive(joined, **total_exprs))


def build_segment_members(
    subtotals: DataFrame, bridge: MeasuredBridge, rules: Rules
) -> Members:
    """Build the members of the bridge's segments, pooling campaigns whose measured fan-out justifies it."""
    if not bridge.shares_widely:
        return Members(subtotals, bridge, rules)
    materialized = materialize(subtotals)
    pooled = find_high_fanout_campaigns(
        materialized, bridge.links, min_copies=POOLING_FROM * materialized.count()
    )
    return (
        PooledMembers(materialized, bridge, rules, pooled)
        if pooled
        else Members(materialized, bridge, rules)
    )


def find_high_fanout_campaigns(
    subtotals: DataFrame, links: DataFrame, min_copies: float
) -> list[str]:
    """Return the campaigns that would add the most rows, and at least ``min_copies``, when joined to their segments."""
    row_counts = aggregate(subtotals, ["campaign_name"], rows="count(*)")
    segment_counts = aggregate(links, ["campaign_name"], segments="count(*)")
    fanout = derive(
        row_counts.join(segment_counts, "campaign_name"),
        copies="double(rows) * (segments - 1)",
    )
    high_fanout = fanout.filter(f"copies >= {min_copies}").orderBy(
        *build_sort_order(largest=["copies"], then=["campaign_name"])
    )
    return [row.campaign_name for row in high_fanout.take(MAX_POOLED_CAMPAIGNS)]


def _sum_terms(
    members: DataFrame, keys: tuple[str, ...], exprs: Mapping[str, str]
) -> DataFrame:
    return aggregate(
        members, keys, **{name: f"sum({expr})" for name, expr in exprs.items()}
    )


def _order_by_size() -> list[Column]:
    return build_sort_order(largest=[f"double({_SIZE})"], then=MEMBER_KEYS)

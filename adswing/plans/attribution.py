"""The attribution analysis as a graph of named steps, from the feeds to the advice."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame

from adswing.operators import (
    budgets,
    countries,
    cuts,
    delivery,
    diagnosis,
    drilldown,
    drivers,
    edits,
    evidence,
    feeds,
    market,
    segments,
)
from adswing.operators.answers import build_action_steps
from adswing.operators.bridge import (
    MeasuredBridge,
    build_campaign_bridge,
    profile_bridge,
    build_top_campaign_bridge,
)
from adswing.operators.compare import pivot_periods
from adswing.operators.members import SEGMENT_MEMBER, Members, build_segment_members
from adswing.periods import Periods
from adswing.relational.frames import cast_decimals_to_double
from adswing.rules import Rules
from adswing.session import run_concurrently, materialize
from adswing.sources.schemas import CAMPAIGN_FEEDS, REGION_FEEDS
from adswing.sources.tables import Tables, open_tables

# The steps to store for a run that picks drivers, for one that also compares them with the market, and for one that
# goes on to grade the evidence.
DIAGNOSIS_MATERIALIZED_STEPS = frozenset({"triggered", "details"})
ASSESSMENT_MATERIALIZED_STEPS = DIAGNOSIS_MATERIALIZED_STEPS | {"core_subtotals"}
EVIDENCE_MATERIALIZED_STEPS = ASSESSMENT_MATERIALIZED_STEPS | {
    "assessment",
    "edits",
    "matched_edits",
    "daily_delivery",
}


def _step(build: Callable[[Attribution], DataFrame]) -> cached_property[DataFrame]:
    """Build a step's plan on first use, and store its result if the run asks for that."""

    @wraps(build)
    def step(run: Attribution) -> DataFrame:
        frame = build(run)
        return materialize(frame) if build.__name__ in run.store else frame

    return cached_property(step)


@dataclass
class Attribution:
    """One comparison of two periods. A step reads only the tables that it depends on.

    ``kinds`` limits the drill-down to some kinds and ``top_only`` to the largest segments. Steps
    are lazy unless named in ``store``; name those that the wanted results read more than once.
    """

    tables: Tables
    periods: Periods
    rules: Rules = Rules()
    kinds: Sequence[str] = delivery.DETAIL_TYPES
    top_only: bool = False
    store: Collection[str] = ()

    def __post_init__(self) -> None:
        for name in self.store:
            if not isinstance(getattr(Attribution, name, None), cached_property):
                raise ValueError(f"there is no step called {name}")

    def require_coverage(self) -> None:
        """Raise ``StaleFeedsError`` unless both region feeds reach the end of the periods."""
        feeds.check_freshness(self.region_days, self.periods)

    def build_together(self, *steps: str) -> None:
        """Build some steps side by side. Whatever stored steps they have in common should be built already."""
        run_concurrently(self.region_feed.sparkSession, partial(getattr, self), steps)

    @_step
    def region_days(self) -> DataFrame:
        """Both region feeds, of any date."""
        return feeds.union_platform_feeds(*open_tables(self.tables, REGION_FEEDS))

    @_step
    def region_feed(self) -> DataFrame:
        """Both region feeds in the periods."""
        return feeds.union_region_feeds(
            *open_tables(self.tables, REGION_FEEDS), self.periods
        )

    @_step
    def campaign_feed(self) -> DataFrame:
        """Both campaign feeds in the periods."""
        return feeds.union_campaign_feeds(
            *open_tables(self.tables, CAMPAIGN_FEEDS), self.periods
        )

    @_step
    def segment_sums(self) -> DataFrame:
        """Every segment's exact spend and new users in both periods."""
        return pivot_periods(self.region_feed, feeds.SEGMENT, feeds.FEED_MEASURES)

    @_step
    def comparison(self) -> DataFrame:
        """Every segment's figures and changes."""
        return segments.compare_segment_periods(
            cast_decimals_to_double(self.segment_sums), self.rules
        )

    @_step
    def triggered(self) -> DataFrame:
        """The segments that moved, unrounded."""
        return segments.fluctuation_trigger(self.comparison, self.rules)

    @_step
    def flags(self) -> DataFrame:
        """The segments that moved, as published."""
        return segments.publish_flags(self.triggered, self.rules)

    @_step
    def ranked_flags(self) -> DataFrame:
        """The same with their positions in the report."""
        return segments.rank_flagged_segments(self.flags)

    @_step
    def top_segments(self) -> DataFrame:
        """The largest segments that moved."""
        return segments.top_segments(self.triggered, self.rules)

    @_step
    def bridge(self) -> DataFrame:
        """The campaigns of the segments to drill into."""
        if self.top_only:
            return build_top_campaign_bridge(self.top_segments, self.campaign_feed)
        return build_campaign_bridge(self.triggered, self.campaign_feed)

    @cached_property
    def measured_bridge(self) -> MeasuredBridge:
        """The bridge, always stored, because its shape decides how the facts are joined."""
        upcoming = {
            *REGION_FEEDS,
            *CAMPAIGN_FEEDS,
            *delivery.group_detail_types_by_table(self.kinds),
        }
        open_tables(self.tables, [name for name in self.tables if name in upcoming])
        return profile_bridge(self.bridge)

    @_step
    def core_subtotals(self) -> DataFrame:
        """The part of the subtotals that the market comparison reads as well."""
        return self._subtotals(
            [kind for kind in self.kinds if kind in delivery.CORE_DETAIL_TYPES]
        )

    @_step
    def subtotals(self) -> DataFrame:
        """The delivery facts summed by campaign and member."""
        if "core_subtotals" not in self.store:
            return self._subtotals(self.kinds)
        others = [kind for kind in self.kinds if kind not in delivery.CORE_DETAIL_TYPES]
        return (
            self.core_subtotals.unionByName(self._subtotals(others))
            if others
            else self.core_subtotals
        )

    @cached_property
    def members(self) -> Members:
        """Every segment's members that pass the spend floor."""
        return build_segment_members(self.subtotals, self.measured_bridge, self.rules)

    @_step
    def details(self) -> DataFrame:
        """The published drill-down."""
        return drilldown.all_details(self.members.leaders())

    @_step
    def candidates(self) -> DataFrame:
        """The published members and their events."""
        return drivers.union_events(
            self.details, drilldown.roll_up_by_event(self.details)
        )

    @_step
    def scores(self) -> DataFrame:
        """Members and events, scored against their segment's move."""
        return drivers.driver_score(
            drilldown.with_segment_context(self.candidates, self.flags)
        )

    @_step
    def findings(self) -> DataFrame:
        """One row per flag with its best drivers and suspected exits."""
        return drivers.build_segment_findings(self.flags, self.candidates, self.rules)

    @_step
    def conclusions(self) -> DataFrame:
        """The findings with headline, reasons and evidence."""
        return diagnosis.conclusions(self.findings, self.rules)

    @_step
    def assessment(self) -> DataFrame:
        """The findings compared with the market, with the verdict on competition."""
        return self.competition_gate(self.findings)

    @_step
    def edits(self) -> DataFrame:
        """The edits made during the periods."""
        return edits.get_member_edits(self.tables["edit_history"], self.periods)

    @_step
    def matched_edits(self) -> DataFrame:
        """The complete edits of the published members."""
        return edits.match_edits(self.details, self.edits).filter("complete")

    @_step
    def exits(self) -> DataFrame:
        """The suspected exits."""
        return drivers.find_suspected_exits(
            drilldown.with_segment_context(self.details, self.flags), self.rules
        )

    @_step
    def daily_delivery(self) -> DataFrame:
        """The days of the members that were edited or are suspected to have stopped, from one pass over the facts."""
        return self.days_of(
            self.matched_edits.select(*SEGMENT_MEMBER).union(
                self.exits.select(*SEGMENT_MEMBER)
            )
        )

    @_step
    def graded_evidence(self) -> DataFrame:
        """Each flag's evidence as lines of text, with the market, the budgets and the grades."""
        changes = edits.add_budget_changes(self.details, self.edits, self.rules)
        dates = evidence.dated_exits(
            self.exits, self.daily_delivery, self.periods, self.rules
        )
        return evidence.build_graded_evidence_lines(
            self.assessment, changes, self.confirmations(self.daily_delivery), dates
        )

    @_step
    def spend_cuts(self) -> DataFrame:
        """Why spend fell, where new users fell with it."""
        return cuts.spend_cut_cause(
            self.flags, self.campaign_feed, self.edits, self.rules
        )

    @_step
    def plannable_events(self) -> DataFrame:
        """The events among which budget may be moved."""
        findings = self.assessment if "assessment" in self.store else self.findings
        return budgets.plannable_events(
            findings, drilldown.roll_up_by_event(self.details), self.rules
        )

    @_step
    def country_actions(self) -> DataFrame:
        """Each country's actions by priority."""
        return countries.country_actions(
            self.assessment, self.ranked_flags, self.segment_sums, self.rules
        )

    @_step
    def worded_actions(self) -> DataFrame:
        """The same in words, with the cause of a spend cut and the destination of a budget."""
        return countries.worded_actions(self.country_actions, self.answers(["region"]))

    @_step
    def market_trend(self) -> DataFrame:
        """The changes of the non-gaming markets."""
        return market.market_trend(self.tables["market_daily"], self.periods)

    def answers(self, keys: Sequence[str]) -> DataFrame:
        """Why spend was cut and where budgets should go, in words, for segments or for some wider ``keys``."""
        return build_action_steps(
            self.spend_cuts,
            budgets.plan_budget_moves(self.plannable_events, self.rules),
            keys,
        )

    def days_of(self, members: DataFrame) -> DataFrame:
        """The daily spend and installs of some published members."""
        return evidence.daily_delivery(
            members, self.measured_bridge.links, self.tables, self.periods
        )

    def confirmations(self, daily: DataFrame) -> DataFrame:
        """The matched edits, each tested against the days of its member that followed it."""
        tested = evidence.add_edit_windows(
            self.matched_edits, daily, self.periods, self.rules
        )
        return evidence.edit_confirmation(tested, self.flags, self.rules)

    def competition_gate(self, flags: DataFrame) -> DataFrame:
        """Add the comparison with the market and the verdict on competition to a frame with one row per flag."""
        if "media" not in self.kinds:
            raise ValueError("the market comparison needs the kind media")
        prices = market.compute_client_cpm_changes(
            self.core_subtotals, self.measured_bridge.links
        )
        counted = market.rising_media(flags, self.details, self.rules)
        return market.competition_gate(
            market.market_comparison(counted, prices, self.market_trend), self.rules
        )

    def _subtotals(self, kinds: Sequence[str]) -> DataFrame:
        return delivery.compute_member_subtotals(
            self.tables, self.periods, kinds, self.measured_bridge.prune
        )

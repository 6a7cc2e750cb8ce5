"""Analysis thresholds. The defaults match the published reports."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, fields


@dataclass(frozen=True)
class Rules:
    """Thresholds and limits. Amounts are in dollars, ``_pct`` values in percent and ``_pp`` in percentage points."""

    # Minimum change that counts as significant, for both segments and their members.
    move_pct: float = 10
    # Lower CPI change threshold, for changes that are still reported alongside a spend change.
    drift_pct: float = 5
    # Minimum spend in both periods for a segment to be evaluated.
    min_segment_spend: float = 100
    # Number of flagged segments the two-week report drills into.
    top_segments: int = 100

    # Minimum spend in either period for a member to be included.
    min_member_spend: float = 30
    # Number of members per segment and kind used in the diagnosis and shown in the tables, respectively.
    members_kept: int = 12
    members_shown: int = 10
    # Minimum share of current spend for a member to count as major.
    major_share_pct: float = 5
    # Minimum significant shift in spend share for any member, an exchange and an event, respectively.
    member_shift_pp: float = 5
    media_shift_pp: float = 3
    event_shift_pp: float = 2

    # Spend is negligible up to the larger of this amount and this fraction of the other period's spend.
    trickle_spend: float = 1
    trickle_fraction: float = 0.05
    # A stopped member can explain a change only if it previously had at least this share or this spend.
    min_exit_share_pct: float = 1
    min_exit_spend: float = 100
    # Multiples of the segment's CPI at which a member is classified as cheap or expensive.
    cheap_factor: float = 0.9
    expensive_factor: float = 1.1

    # Length limits for a single diagnosis.
    max_exits: int = 2
    max_reasons: int = 3
    max_evidence_lines: int = 7
    # Maximum number of actions listed in a country's summary.
    max_country_steps: int = 3

    # Minimum number of major exchanges with rising prices that indicates competition.
    min_rising_media: int = 2
    # A CPI change within this gap of the market's change counts as in line with the market.
    market_gap_pp: float = 5
    # Days before and after an edit over which its effect is measured.
    edit_effect_days: int = 7
    # Number of similar, unedited campaigns used as controls for an edited campaign.
    matched_controls: int = 5
    # Maximum share of an event's spend that can be reallocated to or from it in one week's budget plan.
    budget_move_pct: float = 20
    # Number of days spend must stay negligible to count as a stop.
    min_stopped_days: int = 3
    # Maximum days between a logged edit or campaign stop and the stop or level shift it explains.
    stop_match_days: int = 3
    # Change point penalty for spend, as a multiple of the campaign's squared noise, and the floor for that noise.
    level_penalty: int = 16
    least_noise_pct: float = 5
    # Maximum edit distance for two campaign names to be a possible match.
    max_name_edits: int = field(default=2, metadata={"least": 0})
    # Number of creatives shown in the cohort report.
    top_creatives: int = 10
    # Minimum days with spend and new users required to fit a segment's elasticity.
    min_fit_days: int = 14

    def __post_init__(self) -> None:
        for rule in fields(self):
            value = getattr(self, rule.name)
            min_value = rule.metadata.get("least", 1)
            if rule.type == "int" and not (
                isinstance(value, int) and value >= min_value
            ):
                raise ValueError(
                    f"{rule.name} must be a whole number from {min_value}, not {value!r}"
                )
            if not (isinstance(value, int | float) and 0 <= value < math.inf):
                raise ValueError(
                    f"{rule.name} must be a finite number from 0, not {value!r}"
                )
        if self.budget_move_pct > 100:
            raise ValueError("an event can't give more than 100 percent of its spend")


@dataclass(frozen=True)
class CohortTokens:
    """Campaign name substrings that assign a campaign to the cohort's test or reuse group."""

    test: str = "cohort_test"
    reuse: str = "cohortreuse"

    def __post_init__(self) -> None:
        if not self.test or not self.reuse:
            raise ValueError("an empty cohort token would match every campaign")

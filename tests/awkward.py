"""Randomized input tables covering the edge cases that the schemas allow.

Metrics are drawn from short lists, so ties, zero denominators and values exactly on a threshold are common.
Any value may be null and any row may be duplicated. All names and malformed lines are synthetic.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

from tests.builders import parse_utc

# The first and last day of each period and week, and days just outside them.
DAYS = [
    date(2026, 6, 13) + timedelta(offset)
    for offset in (0, 1, 7, 8, 14, 15, 21, 22, 28, 29)
]
REGIONS = [
    "US",
    "us",
    "US ",
    "NA",
    "",
    "A|B",
    "É",
    "\U0001f680",
    "Ａ",
    "BR",
    "DE",
    "JP",
    "MX",
    "ZA",
]
APPS = [9, 10, 100, -7, 60000000001]
SPENDS = [
    0,
    0,
    1,
    1.005,
    14.995,
    15,
    30,
    30,
    50,
    100,
    100,
    110,
    600,
    1250,
    -15,
    -100,
    0.000001,
    999.6,
    1_500_000,
]
COUNTS = [0, 0, 1, 2, 5, 9, 10, 10, 11, 50, -1]
EDGE_CASE_USER_COUNTS = [float("nan"), float("inf"), 1e12, 0.1234564, 2.5]
SUFFIXES = [
    "",
    "",
    "_cohort_test",
    "_CohortReuse",
    "_cohort-test",
    " <b>&'\"",
    "\\%_",
    "\n",
    "_COHORT_TESTcohortreuse",
]
EVENTS = ["install", "Install", "purchase", "", "NULL", "n/a", None]
EXCHANGES = ["x1", "x2", "X2", "", None]
GROUPS = ["kiss_a", "Kiss A", "wolf_b", "wolf <c>", "", "---", None]
FORMATS = ["video", "image", "", "NULL", None]
BUNDLES = [f"app{i}" for i in range(16)] + ["(unknown)", "", "007", None]
HEADER = "p_date,region,os,app_id,campaign_name,spend,dnu"
CSV_DATES = [
    "2026-07-01",
    "2026-07-02",
    '"2026-07-02"',
    "2026-02-30",
    "2026-7-1",
    " 2026-07-01",
    "",
]
CSV_NAMES = [
    "a",
    "a",
    '"a"',
    '"a,b"',
    '"a ""b"""',
    '""""',
    '""',
    "NULL",
    " a ",
    '"open',
    'mid"dle',
    '"a"b',
]
CSV_NUMBERS = [
    "1",
    "-2.5",
    " 17.5 ",
    "1.25e2",
    "+.5",
    "5.",
    '"7"',
    "",
    "nan",
    "inf",
    "1e999",
    '"1,204.50"',
    "1d",
]


def generate_edge_case_rows(seed: int, everywhere: int = 0) -> dict[str, list]:
    """Generate rows for all tables. ``everywhere`` is the number of campaigns that run in most segments."""
    return _Generator(seed).generate(everywhere)


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.rows: dict[str, list] = defaultdict(list)

    def generate(self, everywhere: int) -> dict[str, list]:
        local_campaigns = [f"c{i}{self.pick(SUFFIXES)}" for i in range(120)] + ["", " "]
        shared_campaigns = [f"everywhere{i}" for i in range(everywhere)]
        for i, segment in enumerate(product(REGIONS, ("Android", "iOS"), APPS)):
            campaigns = self.random.sample(
                local_campaigns, 16 if i % 40 == 0 else self.pick([0, 1, 1, 2])
            )
            campaigns += [
                name for name in shared_campaigns if self.random.random() < 0.7
            ]
            self.feeds(*segment, campaigns)
            self.edits(*segment, campaigns)
        for campaign in local_campaigns[5:] + shared_campaigns + ["unlinked"]:
            self.delivery(
                campaign,
                bundles=(
                    len(BUNDLES)
                    if campaign in shared_campaigns
                    else self.pick([0, 1, 3, 15])
                ),
            )
            self.snapshots(campaign)
        for day, region, os, is_gaming in product(
            DAYS, REGIONS[:-2], ("Android", "iOS"), (False, True)
        ):
            self.add("market_daily", day, region, os, is_gaming, *self.measures()[:3])
        self.extracts()
        return self.rows

    def add(self, table: str, *row: object, filled: int = 0) -> None:
        """Append a row, randomly nulling values after the first ``filled`` and occasionally duplicating the row."""
        row_with_nulls = (*row[:filled], *map(self.blank, row[filled:]))
        self.rows[table] += [row_with_nulls] * (2 if self.random.random() < 0.08 else 1)

    def blank(self, value: object) -> object:
        if self.random.random() < 0.04:
            return None
        return (
            {name: self.blank(field) for name, field in value.items()}
            if isinstance(value, dict)
            else value
        )

    def measures(self) -> tuple:
        return (
            self.pick(SPENDS),
            self.pick(COUNTS),
            1000 * self.pick(COUNTS),
            10 * self.pick(COUNTS),
        )

    def some_days(self) -> list[date]:
        return self.random.sample(DAYS, self.pick([1, 2, 4, 10]))

    def feeds(self, region: str, os: str, app: int, campaigns: list[str]) -> None:
        user_counts = COUNTS + (EDGE_CASE_USER_COUNTS if os == "iOS" else [10**12])
        all_days = [DAYS[0] + timedelta(offset) for offset in range(40)]
        for day in all_days if app == 9 else DAYS:
            is_stable = app in (9, 10)
            spend = self.pick([90, 100, 150] if is_stable else SPENDS)
            dnu = self.pick(user_counts)
            self.add(
                f"{os.lower()}_region_daily",
                app,
                region,
                day,
                spend,
                spend // 10 if is_stable else dnu,
            )
        for campaign in campaigns:
            for day in self.some_days():
                spend = None if region == "BR" else self.pick(SPENDS)
                self.add(
                    f"{os.lower()}_campaign_daily",
                    app,
                    region,
                    day,
                    campaign,
                    spend,
                    self.pick(user_counts),
                )

    def delivery(self, title: str, bundles: int) -> None:
        for exchange in self.random.sample(EXCHANGES, 3):
            campaign = {
                "title": title,
                "payout_event": self.pick(EVENTS),
                "kpi_actions": self.pick(EVENTS),
            }
            for day in self.some_days():
                self.add("delivery_core", day, campaign, exchange, *self.measures())
        for group in self.random.sample(GROUPS, 3):
            creative = {
                "id": "cr1",
                "title": self.pick(["t", None]),
                "group_title": group,
            }
            creative |= {
                "format": self.pick(FORMATS),
                "inventory_format": self.pick(FORMATS),
            }
            for day in self.some_days():
                self.add(
                    "delivery_creative",
                    day,
                    {"title": title},
                    creative,
                    *self.measures(),
                )
        for bundle in self.random.sample(BUNDLES, bundles):
            for day in self.some_days():
                self.add(
                    "delivery_publisher",
                    day,
                    {"title": title},
                    {"app_market_bundle": bundle},
                    *self.measures(),
                )

    def edits(self, region: str, os: str, app: int, campaigns: list[str]) -> None:
        for campaign in campaigns * 6:
            names_by_type = {
                "campaign": [campaign],
                "ad_group": ["g"],
                "media": EXCHANGES,
                "creative": GROUPS,
            }
            entity_type = self.pick([*names_by_type, "campaign", "bundle"])
            edited_at = parse_utc(
                f"{self.pick(DAYS)} {self.pick(['00:00:00', '12:00:00', '23:59:59.999999'])}"
            )
            change = (
                self.pick(["budget", "status"]),
                self.pick(["1", "5", "active"]),
                self.pick(["3", "paused", ""]),
            )
            entity = (
                region,
                os,
                app,
                entity_type,
                self.pick(names_by_type.get(entity_type, BUNDLES)),
                campaign,
            )
            self.add(
                "edit_history",
                self.random.getrandbits(48),
                edited_at,
                *entity,
                *change,
                filled=1,
            )

    def snapshots(self, campaign: str) -> None:
        for day in (
            date(2026, 7, 10),
            date(2026, 7, 13),
            date(2026, 7, 13),
            date(2026, 7, 14),
        ):
            creative = (f"cr{self.random.randrange(150)}", self.pick(GROUPS))
            metrics = (
                self.pick(SPENDS),
                self.pick([0.0, 1.0, 2.5, -1.0, *EDGE_CASE_USER_COUNTS[:2]]),
            )
            theme = self.pick(["romance", "fantasy", None, None, None, None])
            attributes = (
                self.pick(["shot1", "shot2"]),
                theme,
                self.pick([15, 30]),
                "1:1",
                self.pick(FORMATS),
            )
            self.add(
                "creative_snapshot", day, campaign, *creative, *metrics, *attributes
            )

    def extracts(self) -> None:
        for extract_id in range(30):
            exported_at = parse_utc(f"2026-07-0{self.pick([3, 4, 5])} 06:00:00")
            lines = [self.pick([HEADER] * 5 + [HEADER.upper(), ""])]
            for _ in range(20):
                fields = [
                    self.pick(CSV_DATES),
                    self.pick(["NA", "US", ""]),
                    "iOS",
                    "007",
                    self.pick(CSV_NAMES),
                ]
                fields += [self.pick(CSV_NUMBERS) for _ in range(3)]
                lines.append(
                    self.pick(
                        [",".join(fields[: self.pick([0, 3, 6, 7, 7, 7, 8])])] * 9
                        + [HEADER]
                    )
                )
            for line_no, line in enumerate(lines, start=1 if extract_id else 2):
                self.add(
                    "extract_lines", extract_id, line_no, exported_at, line, filled=4
                )

"""Detect credentials in text, including those that are recognisable only from multiple components.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are reported on their
own. Weak matches are reported only if an interval join finds a complementary match nearby in the same scope.
Scopes never span documents, so the join runs map-side without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adswing.llm.frames import with_kernel_columns, sanitized_text_col

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential component.

    The detected value is the last capture group of ``pattern``, or the whole match if it has no groups, and must pass
    ``accepts``. The pattern must be valid in both RE2 and Python. A detector is weak if ``needs`` is non-empty: it
    then requires a supporting match with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    needs: tuple[str, ...] = ()

    def is_completed_by(self, other: Detector) -> bool:
        """Check whether ``other`` can confirm this detector's matches. Two weak detectors must need each other."""
        return other.role in self.needs and (
            not other.needs or self.role in other.needs
        )


def _looks_random(value: str) -> bool:
    return (
        all(
            any(map(predicate, value))
            for predicate in (str.islower, str.isupper, str.isdigit)
        )
        and len(set(value)) >= 14
    )


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_ASSIGNMENT = rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::\d+)?"

DETECTORS = (
    Detector("assign", SECRET, _SECRET_ASSIGNMENT, lambda value: len(value) >= 12),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
    Detector(
        "short_secret",
        SECRET,
        _SECRET_ASSIGNMENT,
        lambda value: 4 <= len(value) < 12,
        (IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "opaque_secret",
        SECRET,
        "[A-Za-z0-9+/_-]{24,}={0,2}",
        _looks_random,
        (IDENTIFIER,),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s:/@]*:([^\s/@]+)@",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector("account", IDENTIFIER, _ACCOUNT_ASSIGNMENT, needs=(SECRET,)),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", needs=(SECRET,)),
    Detector("url_host", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST})", needs=(SECRET,)),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server){_ASSIGNMENT_OPERATOR}({_HOST})",
        lambda value: "." in value,
        (SECRET,),
    ),
    Detector(
        "socket", ENDPOINT, r"\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b", needs=(SECRET,)
    ),
)

# A scope ends at a blank line, at a dashed separator line, or before a [section] header.
_SCOPE_END = re.compile(r"\n[\x20\t\r]*(?:(?:-{3,}|\[[^\n\]]*\])[\x20\t\r]*)?(?=\n)")
_FINDINGS_SCHEMA = (
    "findings array<struct<kind string, role string, start long, end long, weak boolean, partner_start long, "
    "match_start long, match_end long>>"
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 300,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``findings`` column of credential spans, sorted by start offset and then by order in ``detectors``.

    A span covers the value but not the key it is assigned to. Offsets are 0-based code points and ``end`` is exclusive.
    ``match_start`` and ``match_end`` delimit the full regex match, including the key.
    A ``weak`` finding has a complementary match within ``reach`` characters, which starts at ``partner_start``.
    Text is scanned without truncation, and null or empty text has no findings. Duplicate rows are each scanned,
    an empty input produces an empty result, and an existing ``findings`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> list:
        # Prefilter with RE2, which rules out most texts at a fraction of the cost of extracting match offsets.
        detectors_by_row: dict[int, list[Detector]] = {}
        for detector in detectors:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            ).to_pylist():
                detectors_by_row.setdefault(row, []).append(detector)
        findings = {
            row: list(_scan_text(texts[row].as_py(), row_detectors, reach))
            for row, row_detectors in detectors_by_row.items()
        }
        return [[findings.get(row, []) for row in range(len(texts))]]

    return with_kernel_columns(
        docs, sanitized_text_col(text_column), scan_batch, _FINDINGS_SCHEMA
    )


class _DetectorMatch(NamedTuple):
    start: int
    end: int
    detector: Detector
    whole_match: tuple[int, int]

    def gap(self, other: _DetectorMatch) -> int:
        """Return the number of characters between two matches; negative if they overlap."""
        return max(self.start, other.start) - min(self.end, other.end)


class _IntervalIndex:
    """The build side of the interval join. Each probe is one binary search, regardless of the number of matches."""

    def __init__(self, sorted_matches: Iterable[_DetectorMatch]) -> None:
        self._parts = list(sorted_matches)
        self._furthest = list(
            accumulate(
                self._parts, lambda acc, match: match if match.end > acc.end else acc
            )
        )

    def neighbours(self, match: _DetectorMatch, reach: int) -> list[_DetectorMatch]:
        """Return the nearest match on each side, if it is within ``reach`` characters."""
        index = bisect_right(self._parts, match.start, key=lambda other: other.start)
        nearest = (
            self._furthest[max(index - 1, 0) : index] + self._parts[index : index + 1]
        )
        return [other for other in nearest if match.gap(other) <= reach]


def _scan_text(text: str, detectors: Sequence[Detector], reach: int) -> Iterator[tuple]:
    matches = []
    for detector in detectors:
        pattern = re.compile(detector.pattern, re.ASCII)
        candidates = (
            _DetectorMatch(*m.span(pattern.groups), detector, m.span())
            for m in pattern.finditer(text)
        )
        matches += [
            match
            for match in candidates
            if detector.accepts(text[match.start : match.end])
        ]
    matches.sort(key=lambda match: match.start)
    scope_ends = [m.start() for m in _SCOPE_END.finditer(text)]
    for _, scope_matches in groupby(
        matches, lambda match: bisect_right(scope_ends, match.start)
    ):
        yield from _pair_matches(list(scope_matches), reach)


def _pair_matches(matches: Sequence[_DetectorMatch], reach: int) -> Iterator[tuple]:
    """Yield a scope's strong matches, plus weak matches that have a nearby complement and overlap no strong match."""
    strong_index = _IntervalIndex(
        match for match in matches if not match.detector.needs
    )
    complement_indexes = {
        detector: _IntervalIndex(
            match for match in matches if detector.is_completed_by(match.detector)
        )
        for detector in {match.detector for match in matches}
    }
    for match in matches:
        finding = (match.detector.kind, match.detector.role, match.start, match.end)
        partners = complement_indexes[match.detector].neighbours(match, reach)
        if not match.detector.needs:
            yield *finding, False, None, *match.whole_match
        elif partners and not strong_index.neighbours(match, reach=-1):
            yield *finding, True, min(partners, key=match.gap).start, *match.whole_match

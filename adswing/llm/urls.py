"""Allow or block URLs using glob rules.

All rules are compiled into one bit-parallel automaton, which scans each canonical URL once without backtracking.
No shuffle is needed, so host skew doesn't affect performance.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import with_kernel_columns, sanitized_text_col
from adswing.llm.kernels.wildcards import GlobAutomaton

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This character can't appear in a host or path, so wildcards can't match across the boundary.
_HOST_PATH_SEPARATOR = "#"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Percent escapes, except for "#", "%", "/", ":", "?" and "@": decoding those would change how the URL is parsed.
_ESCAPES = re.compile("(?:%(?!2[35F]|3[AF]|40)[0-9A-F]{2})+", re.IGNORECASE)
_PORT = re.compile(r":[0-9]*\Z")
# URLs that don't match this pattern are already normalised.
_NON_CANONICAL_PATTERN = (
    rf"[%:@]|//|/\.|\.{_HOST_PATH_SEPARATOR}|{_HOST_PATH_SEPARATOR}$"
)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose full host matches any glob in ``hosts`` and whose path matches ``path``."""

    name: str
    verdict: str
    hosts: tuple[str, ...]
    path: str


def glob_rule(verdict: str, host: str = "*", path: str = "*") -> UrlRule:
    """Build a rule from two globs: ``*`` matches any string, ``?`` one character, and a backslash escapes either."""
    return UrlRule(f"{host} {path}", verdict, (host,), path)


def site_rules(verdicts: Mapping[str, str]) -> list[UrlRule]:
    """Rules for sites such as ``example.org/es/``, longest first.

    A site covers its host and all subdomains, and every path that starts with its own.
    """
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, slash, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
        rules.append(
            UrlRule(site, verdicts[site], (host, f"*.{host}"), f"{slash}{path}*")
        )
    return rules


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    *,
    normalise: bool = False,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the name of the first matching ``rule``, and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both are
    empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    URLs are never truncated, duplicate rows get the same verdict, and empty input produces empty output. Existing
    columns with the same names are overwritten.

    With ``normalise``, URLs are normalised before matching: userinfo, ports and trailing host dots are stripped,
    percent escapes are decoded, repeated slashes, ``.`` and ``..`` are resolved, and an empty path becomes ``/``. The
    ``host`` and ``path`` output columns are unaffected.
    """
    globs = [
        (rule, host.translate(_LOWER) + _HOST_PATH_SEPARATOR + rule.path)
        for rule in rules
        for host in rule.hosts
    ]
    automaton = GlobAutomaton([glob for _, glob in globs])
    names = pa.array([*(rule.name for rule, _ in globs), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule, _ in globs), default])

    def match_rules(urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        match_indices = automaton.first_match(
            _normalise_urls(urls) if normalise else urls
        )
        return names.take(match_indices), verdicts.take(match_indices)

    host, path = (
        F.regexp_extract(sanitized_text_col(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    return with_kernel_columns(
        parsed,
        F.concat_ws(_HOST_PATH_SEPARATOR, "host", "path"),
        match_rules,
        "rule string, verdict string",
    )


def _normalise_urls(urls: pa.Array) -> pa.Array:
    is_non_canonical = pc.match_substring_regex(urls, _NON_CANONICAL_PATTERN)
    normalised = [
        _normalise_url(url) for url in urls.filter(is_non_canonical).to_pylist()
    ]
    return pc.replace_with_mask(urls, is_non_canonical, pa.array(normalised, urls.type))


def _normalise_url(url: str) -> str:
    """Return the canonical form of a host and path, based on RFC 3986, section 6.2."""
    host, _, path = _ESCAPES.sub(lambda match: unquote(match[0]), url).partition(
        _HOST_PATH_SEPARATOR
    )
    host = _PORT.sub("", host.rpartition("@")[2]).rstrip(".").translate(_LOWER)
    if host or path:
        trailing_slash = "/" if posixpath.basename(path) in ("", ".", "..") else ""
        path = posixpath.normpath("/" + path.lstrip("/")).rstrip("/") + trailing_slash
    return host + _HOST_PATH_SEPARATOR + path

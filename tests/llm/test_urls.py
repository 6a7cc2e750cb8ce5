"""Test the glob automaton against ``fnmatch`` and the URL rules against hand-labelled examples."""

from __future__ import annotations

from fnmatch import fnmatchcase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adswing.llm.kernels.wildcards import GlobAutomaton
from adswing.llm.queries import SITE_VERDICTS
from adswing.llm.urls import glob_rule, classify_urls, site_rules
from tests.builders import make_df, values


def first_matches(globs, strings):
    return GlobAutomaton(globs).first_match(pa.array(strings, pa.string())).tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("ab🙂*?", max_size=9), max_size=40),
    st.lists(st.text("abc🙂", max_size=10), max_size=12),
)
def test_glob_automaton_matches_fnmatch(globs, strings):
    matches = (
        [fnmatchcase(string, glob) for glob in globs] + [True] for string in strings
    )
    assert first_matches(globs, strings) == [row.index(True) for row in matches]


def test_globs_support_multiword_state_and_escaped_wildcards():
    globs = ["a" * 100 + "*" + "b" * 100, r"a\*"]
    assert GlobAutomaton(globs).words == 4
    assert first_matches(
        globs, ["a" * 150 + "b" * 100, "a" * 99 + "b" * 101, "a*", "ab"]
    ) == [0, 2, 1, 2]


def test_large_glob_list_preserves_order():
    globs = [f"*.site{i}.test#*" for i in range(5000)]
    assert first_matches(
        globs, [f"www.site{i}.test#/" for i in range(0, 5001, 25)]
    ) == [*range(0, 5001, 25)]


def test_uses_longest_site_match_then_falls_back_to_globs(spark):
    long_path = "/es/" + "x" * 20_000
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.net/a.com/de/?u=http://b.com/de/": (
            "É.net",
            "/a.com/de/",
            None,
            "allow",
        ),
        "http://spam.com/fr/": ("spam.com", "/fr/", "com/fr/", "allow"),
        "http://spam.com/it/\n": ("spam.com", "/it/\n", "Spam.* *", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = make_df(spark, "url string", [(url,) for url in cases])
    classified_df = classify_urls(
        urls_df, [*site_rules(SITE_VERDICTS), glob_rule("block", host="Spam.*")]
    )
    assert {url: tuple(rest) for url, *rest in values(classified_df)} == cases


def test_normalisation_matches_equivalent_urls(spark):
    # The usernames and password are dummy test values.
    blocked = [
        *(
            f"http://{host}/es/"
            for host in (
                "example.org:8080",
                "ann:pw@example.org",
                "example.org.",
                "%45xample.org",
            )
        ),
        *(
            f"http://example.org{path}"
            for path in (
                "/%65s/",
                "//es//1",
                "/en/../es/.",
                "/../es/1/..",
                "/x/%2e%2E/es/",
            )
        ),
        "http://example.org" + "/x/.." * 20_000 + "/es/",
        "http://example.net/caf%C3%A9/",
        "http://[::1]:80",
    ]
    allowed = [
        *(
            f"http://example.org{path}"
            for path in ("/es/../en/", "/es%2F", "/es", "/%2565s/", "/%zz%ff%", "/.es/")
        ),
        *("http://example.org@other.org/es/", "http://example.org%23/es/", "", None),
    ]
    rules = site_rules(
        {"example.org/es/": "block", "example.net/café/": "block", "[::1]/": "block"}
    )
    urls_df = make_df(spark, "url string", [(url,) for url in blocked + allowed])
    classified_df = classify_urls(urls_df, rules, normalise=True)
    assert dict(values(classified_df, "url", "verdict")) == dict.fromkeys(
        blocked, "block"
    ) | dict.fromkeys(allowed, "allow")
    assert values(classified_df, "host", "path") == values(
        classify_urls(urls_df, rules), "host", "path"
    )


def test_empty_rules_return_default_verdict(spark):
    assert values(
        classify_urls(make_df(spark, "url string", [("http://a/",)]), [], "block"),
        "verdict",
    ) == ["block"]

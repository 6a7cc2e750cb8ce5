"""Test the secret scanner against reference regexes and hand-written cases. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from adswing.llm.credentials import find_secrets
from adswing.llm.queries import secret_spans
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

ACCESS = "AKIA" + "TEST0" * 3
OPAQUE = "MadeUp0For1The2Tests3/Only4+xyzQ"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def test_standalone_secrets_match_reference_rules(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        "AKIA",
        "0123456",
        "abcdef01",
        "XYZ",
        "🙂",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        *EDGE_CASE_TEXTS,
        "é " * 500_000 + ACCESS,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    assert values(secret_spans(spark, str(tmp_path)).drop("spans")) == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        '🙂 Token = "0123456789abcdef"',
        f"user=ann secret={ACCESS}",
        "0123456789abcdeapi_key=MadeUpForTests",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    standalone_spans = [
        "assign:2:27,hex:11:27",
        "assign:9:35,access:16:35",
        "hex:0:16,assign:15:37",
        "",
    ]
    linked_spans = ["", "account:5:8,", "", ""]
    assert values(
        secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    ) == [
        (
            doc_id,
            hashlib.sha256(spans.encode()).hexdigest(),
            linked_spans[doc_id] + spans,
        )
        for doc_id, spans in enumerate(standalone_spans)
    ]


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    cases = {
        "password = tulip7": [],
        "user: ann, see https://example.org or 10.0.0.1:80": [],
        f"https://example.org/share/{OPAQUE}": [],
        "user: ann\npassword = tulip7": [
            ("account", "ann"),
            ("short_secret", "tulip7"),
        ],
        "user: ann\r\n\r\npassword = tulip7": [],
        "[one]\nuser=ann\n[two]\npassword=tulip7\nhost=db.example.org": [
            ("short_secret", "tulip7"),
            ("host", "db.example.org"),
        ],
        "user=ann"
        + " " * 291
        + "password=tulip7": [("account", "ann"), ("short_secret", "tulip7")],
        "user=ann" + " " * 292 + "password=tulip7": [],
        f"{ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque_secret", OPAQUE)],
        f"{ACCESS} secret={OPAQUE} 10.0.0.1:80": [
            ("access", ACCESS),
            ("assign", OPAQUE),
            ("socket", "10.0.0.1:80"),
        ],
        "🙂 db://ann:tulip7@example.org:5432/x": [
            ("url_user", "ann"),
            ("url_password", "tulip7"),
            ("url_host", "example.org:5432"),
        ],
    }
    rows = find_secrets(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(f.kind, row.text[f.start : f.end]) for f in row.findings]
        for row in rows
    } == cases


def test_matches_in_dense_scope_link_to_nearest_partner(spark):
    line = "user=ann password=tulip7" + " " * 20 + "\n"
    findings = (
        find_secrets(make_documents_df(spark, [(1, line * 5000)])).first().findings
    )
    assert len(findings) == 10_000
    assert all(
        finding.weak and abs(finding.partner_start - finding.start) == 13
        for finding in findings
    )

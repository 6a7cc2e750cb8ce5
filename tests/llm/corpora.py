"""Helpers for generating small test corpora. All words and all edge-case or malformed texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ro"],
    "bb": ["sch", "ung", "ber", "eit", "ö", "pf", "ne"],
    "cc": ["на", "ло", "сть", "при", "ка", "ов"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "é́ 🙂 漢字 ",
    "123 456 !!!",
    "a\x0bb\x0cc\x1cd",
]


def words(chance: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(2, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(
        word + chance.choice(["", "", "", "", ",", "."])
        for word in words(chance, count, lang)
    )


def junk(chance: random.Random, count: int) -> str:
    """Generate low-quality text: all-caps exclamations, a navigation menu or a single repeated word."""
    tokens = words(chance, count)
    return chance.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:1] * count)]
    )


def replace_random_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for i in chance.sample(range(len(tokens)), num_edits):
        tokens[i] = f"w{chance.getrandbits(24)}"
    return " ".join(tokens)


def xxhash64(*parts: str | int | bytes) -> int:
    """Compute Spark's ``xxhash64``, unsigned. Each part's hash seeds the next, and integers are hashed as longs."""
    state = 42
    for part in parts:
        if isinstance(part, int):
            part = (part % 2**64).to_bytes(8, "little")
        state = xxhash.xxh64_intdigest(
            part.encode() if isinstance(part, str) else part, state
        )
    return state


def make_clustered_vectors(
    count: int, num_clusters: int = 20, dim: int = 64
) -> np.ndarray:
    """Generate integer vectors around random centroids, with noise at half the centroids' standard deviation."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 100, (num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centroids + rng.normal(0, 50, (count, dim))).astype(np.int64)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)

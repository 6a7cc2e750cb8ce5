"""Test that the Bloom filter has no false negatives and meets the expected false positive rate for its size."""

from __future__ import annotations

import pytest

from adswing.relational.broadcasts import BROADCAST_BYTES
from adswing.relational.sieve import BloomFilterLayout, BloomFilter, BloomFilterSizing
from tests.builders import make_df, values

NUM_ABSENT_KEYS = 300_000


def keys(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "'campaign ' || id AS name", "id % 7 AS day"
    )


def measure_false_positive_rate(spark, num_keys, sizing):
    bloom_filter = BloomFilter(keys(spark, 0, num_keys), ["name", "day"], sizing)
    assert bloom_filter.passed(keys(spark, 0, num_keys)).count() == num_keys
    return (
        bloom_filter.shape,
        1
        - bloom_filter.rejected(keys(spark, -NUM_ABSENT_KEYS, 0)).count()
        / NUM_ABSENT_KEYS,
    )


@pytest.mark.parametrize("count", [100, 20_000, 300_000, 3_000_000])
def test_false_positive_rate_stays_bounded_as_key_count_grows(spark, count):
    layout, false_positive_rate = measure_false_positive_rate(
        spark, count, BloomFilterSizing()
    )
    assert (layout.hashes, layout.parts) == (8, 1)
    assert false_positive_rate < 0.002


@pytest.mark.parametrize(
    ("count", "parts", "hashes", "most"),
    [
        (24_000, 3, 8, 0.002),
        (100_000, 4, 4, 0.07),
        (200_000, 4, 2, 0.25),
        (500_000, 4, 1, 0.58),
    ],
)
def test_large_filter_is_sharded_and_uses_fewer_hashes_at_capacity(
    spark, count, parts, hashes, most
):
    layout, false_positive_rate = measure_false_positive_rate(
        spark, count, BloomFilterSizing(part_bytes=300 * 96, max_parts=4)
    )
    assert (layout.parts, layout.hashes) == (parts, hashes)
    assert false_positive_rate < most


def test_shard_size_never_exceeds_broadcast_limit():
    assert BloomFilterSizing().shape(10**8) == BloomFilterLayout(
        8 * (BROADCAST_BYTES // 96), hashes=8, parts=8
    )
    assert BloomFilterSizing().shape(10**12) == BloomFilterLayout(
        8 * (BROADCAST_BYTES // 96), hashes=1, parts=8
    )


@pytest.mark.parametrize("wanted", [[], [None], ["a", "a", "c"]])
def test_every_row_is_passed_or_rejected_with_columns_unchanged(spark, wanted):
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    bloom_filter = BloomFilter(
        make_df(spark, "name string", [(name,) for name in wanted]), ["name"]
    )
    input_df = make_df(spark, "name string, n int", rows)
    assert values(bloom_filter.passed(input_df)) == [
        row for row in rows if row[0] in wanted
    ]
    assert values(bloom_filter.rejected(input_df)) == [
        row for row in rows if row[0] not in wanted
    ]


def test_mismatched_key_types_raise_error(spark):
    with pytest.raises(ValueError, match="different types"):
        BloomFilter(make_df(spark, "n int", [(1,)]), ["n"]).passed(
            make_df(spark, "n long", [(1,)])
        )

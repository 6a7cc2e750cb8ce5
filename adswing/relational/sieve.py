"""Scan-time row filtering with a blocked Bloom filter (Putze, Sanders and Singler, 2007).

Each key hashes to one 512-bit block and sets a few of its bits. The blocks are stored as table rows, built by an
aggregation and probed with a broadcast join. Each key takes two bytes regardless of its length, so the filter can
avoid a shuffle even when the keys themselves are far too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.relational.broadcasts import BROADCAST_BYTES, ENTRY_BYTES
from adswing.relational.frames import aggregate, derive, project
from adswing.session import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# A block's words are split into equal lanes, one per hash function.
_HASH_COUNTS = (1, 2, 4, 8)
# A task shuffles every block it updates, so it should process many hashes per block.
_HASHES_PER_TASK = 4_000_000


class BloomFilterLayout(NamedTuple):
    """A Bloom filter's number of blocks, bits set per key, and broadcast parts that the blocks are split across."""

    blocks: int
    hashes: int
    parts: int


@dataclass(frozen=True)
class BloomFilterSizing:
    """Sizing policy that allocates ``bits_per_key``, in up to ``max_parts`` parts of at most ``part_bytes`` each.

    The defaults give a false positive rate of about 0.1% for up to 90 million keys. Beyond that the filter stops
    growing and each key sets fewer bits: the rate is 3% for twice as many keys and 50% for a billion.
    """

    bits_per_key: int = 16
    part_bytes: int = BROADCAST_BYTES
    max_parts: int = 8
    least_blocks: int = 256

    def shape(self, num_keys: int) -> BloomFilterLayout:
        """Compute the filter layout for ``num_keys`` distinct keys."""
        blocks_per_part = max(
            1, self.part_bytes // (8 * _WORDS_PER_BLOCK + ENTRY_BYTES)
        )
        target_blocks = max(
            self.least_blocks, math.ceil(num_keys * self.bits_per_key / _BLOCK_BITS)
        )
        num_blocks = min(target_blocks, self.max_parts * blocks_per_part)
        load_factor = num_keys / (num_blocks * _BLOCK_BITS)
        num_hashes = min(
            _HASH_COUNTS,
            key=lambda count: (1 - math.exp(-count * load_factor)) ** count,
        )
        return BloomFilterLayout(
            num_blocks,
            num_hashes,
            math.ceil(num_blocks / blocks_per_part) if num_keys else 0,
        )


class BloomFilter:
    """Tests whether a row's ``keys`` are possibly in ``build_df`` or definitely absent. Null is a valid key value.

    ``build_df`` is read once, to materialize and count its key hashes.
    """

    def __init__(
        self,
        build_df: DataFrame,
        keys: Sequence[str],
        sizing: BloomFilterSizing = BloomFilterSizing(),
    ) -> None:
        self._types = build_df.select(*keys).dtypes
        self._keys = keys
        self._hash = f"xxhash64({', '.join(keys)})"
        hashes = materialize(project(build_df, [], _hash=self._hash))
        row_count, distinct_count = hashes.selectExpr(
            "count(*)", "approx_count_distinct(_hash)"
        ).first()
        self.shape = sizing.shape(distinct_count)
        hashes = hashes.coalesce(1 + row_count // _HASHES_PER_TASK)
        word_exprs = {
            f"_word{word}": f"bit_or({mask})" for word, mask in enumerate(self._masks())
        }
        block_hashes = self._place(hashes, "_hash").withColumnRenamed(
            "_block", "_filled"
        )
        self._blocks = aggregate(block_hashes, ["_filled"], **word_exprs)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._probe(df).filter("_passed").drop("_passed")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`passed`."""
        return self._probe(df).filter("NOT _passed").drop("_passed")

    def _probe(self, df: DataFrame) -> DataFrame:
        if (key_types := df.select(*self._keys).dtypes) != self._types:
            raise ValueError(
                f"keys of different types hash differently: {key_types} and {self._types}"
            )
        all_bits_set = " AND ".join(
            f"~_word{word} & {mask} = 0" for word, mask in enumerate(self._masks())
        )
        df = derive(self._place(df, self._hash), _passed="false")
        for part_index in range(self.shape.parts):
            part = F.broadcast(
                self._blocks.filter(f"_filled % {self.shape.parts} = {part_index}")
            )
            probed = df.join(
                part, F.expr(f"_block = _filled AND {all_bits_set}"), "left"
            )
            df = derive(probed, _passed="_passed OR _filled IS NOT NULL").drop(
                *self._blocks.columns
            )
        return df.drop("_block", "_draws")

    def _place(self, df: DataFrame, hash_expr: str) -> DataFrame:
        return derive(
            df,
            _block=f"pmod({hash_expr}, {self.shape.blocks})",
            _draws=f"xxhash64({hash_expr})",
        )

    def _masks(self) -> list[str]:
        """Build a key's bitmask per word. A sub-hash's low six bits select the bit, and the next the word in its lane."""
        words_per_lane = _WORDS_PER_BLOCK // self.shape.hashes
        sub_hashes = (
            f"shiftright(_draws, {8 * words_per_lane * (word // words_per_lane)})"
            for word in range(_WORDS_PER_BLOCK)
        )
        return [
            f"shiftleft(bigint(shiftright({sub_hash}, 6) & {words_per_lane - 1} = {word % words_per_lane}), int({sub_hash} & 63))"
            for word, sub_hash in enumerate(sub_hashes)
        ]


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose keys aren't in ``build_df``, without shuffling ``df``. Matching rows are always kept.

    Follow this with an exact join if false positives matter.
    """
    return BloomFilter(build_df, keys).passed(df)

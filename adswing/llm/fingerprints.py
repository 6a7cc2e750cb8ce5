"""Document fingerprints by Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019), in built-in functions.

Plain MinHash sees a text as a set. Here each k-mer is numbered by its occurrence, so that repeats count, and each
sample is a tuple of the least few k-mers in the order of the text, so that rearranging counts too. The share of equal
samples therefore follows the edit distance.

A fingerprint is one expression over its own text: nothing is exploded or shuffled, and the work is two sorts of the
text's k-mers. The permutations are rotations of one hash, so the least k-mers under each are neighbours in that sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import sanitized_text_col
from adswing.llm.scripts import UNSPACED_SCRIPT_RANGES
from adswing.llm.sequences import bind, count_below

# What k-mers are made of: words, with each character of an unspaced script as one, or all single code points.
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]++|\S"
CHARACTER_PATTERN = r"(?s)."

# A k-mer is one long that sorts by its 32-bit hash, and then by its place in the text.
_HASH_BITS, _PLACE_BITS = 32, 31
_POSITION_MASK = (1 << _PLACE_BITS) - 1
_HASH_MASK = ((1 << _HASH_BITS) - 1) << _PLACE_BITS


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprint has ``samples`` tuples of ``picks`` k-mers, each of ``width`` matches of the pattern ``token``.

    More picks make it more sensitive to order and less tolerant of changes; with one, it is a weighted MinHash.
    """

    width: int = 2
    picks: int = 2
    samples: int = 64
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.width, self.picks, self.samples) < 1:
            raise ValueError(
                "a fingerprint needs at least one sample of one k-mer of one token"
            )

    def fingerprint(self, text: Column) -> Column:
        """The samples of a text that isn't null, as an array of integers."""
        kmers = bind(F.regexp_extract_all(text, F.lit(self.token), 0), self._kmers)
        return bind(
            F.sort_array(bind(F.sort_array(kmers), _rehash_repeated_kmers)),
            self._samples,
        )

    def _kmers(self, tokens: Column) -> Column:
        def kmer(place: Column) -> Column:
            return _pack_hash_and_position(
                F.xxhash64(
                    *(F.get(tokens, place + step) for step in range(self.width))
                ),
                place,
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.width, F.lit(0))),
            kmer,
        )

    def _samples(self, ranked: Column) -> Column:
        def sample(rotation: Column) -> Column:
            first = count_below(
                ranked, rotation.cast("long") * (_HASH_MASK // self.samples)
            )
            least = bind(
                first,
                lambda at: F.sequence(
                    at, at + F.least(F.size(ranked), F.lit(self.picks)) - 1
                ),
            )
            in_text_order = F.sort_array(
                F.transform(
                    least,
                    lambda at: _swap_hash_and_position(ranked[at % F.size(ranked)]),
                )
            )
            return F.hash(
                F.transform(in_text_order, lambda kmer: kmer % (1 << _HASH_BITS))
            )

        return F.transform(F.sequence(F.lit(0), F.lit(self.samples - 1)), sample)


def add_fingerprints(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    *,
    text_column: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add each text's fingerprint as the column ``name``, replacing one of that name.

    Every token counts, however long the text. Texts with the same tokens get the same fingerprint, and so do repeated
    rows. A text with fewer tokens than a k-mer is one k-mer, so null, empty and blank texts are all alike. K-mers that
    tie in their hash count as repeats of one. An empty table stays empty.
    """
    return docs.withColumn(name, scheme.fingerprint(sanitized_text_col(text_column)))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints of one scheme agree, from 0 to 1; null if either is."""
    return F.size(
        F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    ) / F.size(one)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, with eight digits a sample."""
    digits = F.transform(
        fingerprint,
        lambda sample: F.lpad(F.hex(F.pmod(sample, F.lit(1 << 32))), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Hash every repeat among sorted k-mers anew with its occurrence number: its distance from the first of them."""

    def number(kmer: Column, index: Column) -> Column:
        hashed = kmer.bitwiseAND(_HASH_MASK)
        occurrence = (index - count_below(kmers, hashed)).cast("long")
        repeat = _pack_hash_and_position(
            F.xxhash64(hashed, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )
        return F.when(F.get(kmers, index - 1) >= hashed, repeat).otherwise(kmer)

    return F.transform(kmers, number)


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(place)


def _swap_hash_and_position(kmer: Column) -> Column:
    return F.shiftleft(kmer.bitwiseAND(_POSITION_MASK), _HASH_BITS).bitwiseOR(
        F.shiftright(kmer, _PLACE_BITS)
    )

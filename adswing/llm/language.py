"""Word-level language identification with a conditional random field (CRF), supporting code-switched text.

Only document-level labels are available, so the CRF is trained on sequences built by concatenating passages from
different documents. Inference requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adswing.llm.frames import (
    with_kernel_columns,
    quoted_col,
    map_batches,
    sanitized_text_col,
    uniform,
)
from adswing.llm.kernels.arrays import bounded_slices, to_list_array, owners
from adswing.llm.kernels.crf import SequenceBatch, Crf, train_crf
from adswing.llm.kernels.spelling import (
    HASHED_FEATURES,
    UNSPACED_WORD,
    extract_normalised_words,
    build_word_features,
)
from adswing.llm.model_files import read_model, write_model
from adswing.llm.scripts import UNSPACED_SCRIPT_RANGES
from adswing.relational.frames import aggregate, derive
from adswing.relational.sieve import BloomFilter
from adswing.session import materialize

UNDETERMINED = "und"
# Minimum count for a lexicon word. Rarer words would only teach the CRF that its training words are in the lexicon.
_LEAST_USES = 3
_PASSAGE_WORDS = 24
# Split very long words so that passage size is bounded as well as word count.
_PASSAGE = rf"(?:(?:{UNSPACED_WORD}|[^\s{UNSPACED_SCRIPT_RANGES}]{{1,64}})\s{{0,4}}){{1,{_PASSAGE_WORDS}}}"
_PASSAGES_PER_CHAIN, _PASSAGES_PER_STEP = 4, 192
# Words are weighted by length up to this cap, so that one encoded blob can't outweigh the surrounding prose.
_MOST_VOTES = 16
_PREDICTION = "lang_pred string, score double, runs array<struct<lang string, first_word int, n_words int>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model: the language labels, a lexicon of frequent words for each, and the CRF."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    field: Crf

    def predict(self, texts: pa.Array) -> tuple:
        """Compute the ``lang_pred``, ``score`` and ``runs`` columns for :func:`identify_languages`."""
        words = extract_normalised_words(texts)
        marginals = self.field.marginals(build_word_features(words, self.lexicons))
        text_ids = owners(words.offsets)
        word_counts = np.diff(words.offsets)
        weights = np.minimum(
            pc.utf8_length(words.vocabulary).to_numpy(), _MOST_VOTES
        ).astype(np.float32)[words.ids]
        scores = np.array(
            [
                np.bincount(text_ids, weights * probabilities, len(texts))
                for probabilities in marginals.T
            ]
        )
        scores = scores / np.maximum(np.bincount(text_ids, weights, len(texts)), 1)
        names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1)
        )
        spans = starts - words.offsets[text_ids[starts]], np.diff(
            starts, append=len(labels)
        )
        runs = pa.StructArray.from_arrays(
            [names.take(labels[starts]), *spans], ["lang", "first_word", "n_words"]
        )
        predictions = np.where(
            word_counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        return (
            names.take(predictions),
            scores.max(axis=0).clip(0, 1),
            to_list_array(runs, np.searchsorted(starts, words.offsets)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        settings = {
            "languages": list(self.languages),
            "lexicons": [words.to_pylist() for words in self.lexicons],
        }
        write_model(spark, folder, "language", settings, asdict(self.field))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        settings, arrays = read_model(spark, folder, "language")
        lexicons = [pa.array(words, pa.string()) for words in settings["lexicons"]]
        return cls(settings["languages"], lexicons, Crf(**arrays))


def fit_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 2000,
    lexicon_size: int = 10_000,
    epochs: int = 2,
    least_steps: int = 100,
    max_languages: int = 300,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a language identification model on documents with a non-null label, deduplicated by label and text.

    Each lexicon holds the words with a relative frequency of at least ``1 / lexicon_size`` in its language, counted
    over all of those documents. The CRF is trained on a hash-based sample of about ``sample_size`` passages per
    language, with the total capped at twice that target. Training runs for ``epochs`` epochs or ``least_steps`` steps,
    whichever is longer. If there are no labelled words, as in an empty table, the model's only language is ``und``.

    Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    labelled_df = docs.select(
        quoted_col(label_column).cast("string").alias("lang"),
        sanitized_text_col(text_column).alias("text"),
    )
    labelled_df, text_counts_df = _deduplicate_texts(
        labelled_df.filter("lang IS NOT NULL")
    )
    if len(text_counts_df.take(max_languages + 1)) > max_languages:
        raise ValueError(
            f"column {label_column} has over {max_languages} values, which are too many languages"
        )
    partial_counts_df = map_batches(
        labelled_df, _count_words, "lang string, word string, uses long"
    )
    word_counts_df = materialize(
        aggregate(partial_counts_df, ["lang", "word"], uses="sum(uses)")
    )
    totals_df = F.broadcast(
        materialize(
            aggregate(word_counts_df, ["lang"], words="sum(uses)").join(
                text_counts_df, "lang"
            )
        )
    )

    lexicons = _build_lexicons(
        word_counts_df.join(totals_df, "lang"), lexicon_size
    ) or {UNDETERMINED: pa.array([], pa.string())}
    passages = _sample_passages(labelled_df.join(totals_df, "lang"), sample_size).take(
        2 * sample_size * len(lexicons)
    )
    steps = max(least_steps, math.ceil(epochs * len(passages) / _PASSAGES_PER_STEP))
    batches = _generate_training_batches(passages, lexicons, steps) if passages else []
    crf = train_crf(batches, len(lexicons), HASHED_FEATURES + len(lexicons))
    return LanguageModel(list(lexicons), list(lexicons.values()), crf)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the main language), ``score`` (its expected fraction of the letters) and ``runs`` columns.

    A run is a span of consecutive words with the same most probable language. Word positions are zero-based and count
    only words that contain a letter; in scripts without spaces, every two characters count as a word.

    Texts are never truncated, and ties go to the language that sorts first. Null texts and texts with no letters are
    labelled ``und``, with score 0 and no runs. Duplicate rows get the same prediction, and empty input gives empty
    output. Existing columns with the same names as the added ones are overwritten.
    """
    # Memory per word grows with the number of languages, so the slice size must shrink to match.
    slice_bytes = (24 << 20) // max(len(model.languages), 8)
    return with_kernel_columns(
        docs,
        sanitized_text_col(text_column),
        model.predict,
        _PREDICTION,
        slice_bytes,
        by_length=True,
    )


def _deduplicate_texts(labelled_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the texts deduplicated within each language, and the distinct text count per language.

    Only texts that a Bloom filter flags as possible duplicates are shuffled.
    """
    keyed_df = derive(labelled_df, key="xxhash64(lang, text)")
    key_counts_df = materialize(aggregate(keyed_df, ["lang", "key"], copies="count(*)"))
    duplicate_filter = BloomFilter(key_counts_df.filter("copies > 1"), ["key"])
    distinct_df = duplicate_filter.rejected(keyed_df).union(
        materialize(duplicate_filter.passed(keyed_df).distinct())
    )
    return distinct_df.drop("key"), aggregate(key_counts_df, ["lang"], texts="count(*)")


def _build_lexicons(word_counts_df: DataFrame, size: int) -> dict[str, pa.Array]:
    """Build a sorted lexicon of frequent words for each language.

    A minimum relative frequency bounds the lexicon size without ranking all of a language's words in a single task.
    """
    is_frequent = f"uses >= {_LEAST_USES} AND uses >= words / {size}"
    lexicons_df = aggregate(
        word_counts_df, ["lang"], words=f"collect_list(IF({is_frequent}, word, NULL))"
    )
    return {
        lang: pa.array(sorted(words), pa.string())
        for lang, words in sorted(lexicons_df.collect())
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["text"], 8 << 20):
            words = extract_normalised_words(batch["text"][rows])
            languages = batch["lang"][rows].dictionary_encode()
            lang_ids = np.repeat(
                languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
            )
            pairs, counts = np.unique((lang_ids << 32) | words.ids, return_counts=True)
            keys = languages.dictionary.take(pairs >> 32), words.vocabulary.take(
                pairs & (2**32 - 1)
            )
            yield pa.record_batch([*keys, counts], names=["lang", "word", "uses"])


def _sample_passages(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` passages per language from roughly as many texts, in pseudorandom order."""
    fraction = F.least(size / F.col("texts"), F.lit(1.0))
    passage_col = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    passages_df = labelled_df.filter(uniform(F.col("text")) < fraction).withColumn(
        "passage", passage_col
    )
    sampled_df = passages_df.filter(
        uniform(F.col("lang"), F.col("passage"))
        < size * _PASSAGE_WORDS / (F.col("words") * fraction)
    )
    return (
        sampled_df.select("lang", "passage")
        .distinct()
        .orderBy(F.hash("passage"), "lang", "passage")
    )


def _generate_training_batches(
    passages: list, lexicons: dict[str, pa.Array], steps: int
) -> Iterator[tuple[SequenceBatch, np.ndarray]]:
    """Yield batches of sequences of a few random passages each, labelling every word with its passage's language."""
    lang_to_id = {lang: lang_id for lang_id, lang in enumerate(lexicons)}
    texts = pa.array([row.passage for row in passages])
    labels = np.array([lang_to_id[row.lang] for row in passages])
    rng = np.random.default_rng(0)
    permutations = [
        rng.permutation(len(passages))
        for _ in range(math.ceil(steps * _PASSAGES_PER_STEP / len(passages)))
    ]
    for indices in np.concatenate(permutations)[: steps * _PASSAGES_PER_STEP].reshape(
        steps, -1
    ):
        words = extract_normalised_words(texts.take(indices))
        sequences = words._replace(offsets=words.offsets[::_PASSAGES_PER_CHAIN])
        yield build_word_features(sequences, list(lexicons.values())), np.repeat(
            labels[indices], np.diff(words.offsets)
        )

"""Score text quality using word vectors learned from the corpus itself.

Random indexing is a sum over the corpus, so it needs a single pass: each task accumulates a fixed-size table of partial
sums, and Spark aggregates the tables. The sums are integers, so they don't depend on partitioning. A small neural
network then maps each text's pooled vectors to a calibrated probability. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adswing.llm.frames import (
    with_kernel_columns,
    sample_by_hash,
    quoted_col,
    map_batches,
    sanitized_text_col,
)
from adswing.llm.kernels.arrays import bounded_slices, to_list_array
from adswing.llm.kernels.network import Network, fit_network
from adswing.llm.kernels.word_vectors import RandomIndex
from adswing.llm.model_files import read_model, write_model
from adswing.relational.frames import aggregate
from adswing.session import materialize


@dataclass(frozen=True)
class QualityModel:
    """Text quality classifier consisting of word vectors and a network that scores the pooled vectors."""

    index: RandomIndex
    vectors: np.ndarray
    network: Network

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``score`` and ``predicted`` values that :func:`score_quality` adds as columns."""
        scores = self.network.probabilities(self.index.pool(self.vectors, texts))
        return scores, (scores >= 0.5).astype(np.int32)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        arrays = {"vectors": self.vectors, **asdict(self.network)}
        settings = {
            "index": asdict(self.index),
            "temperature": arrays.pop("temperature"),
        }
        write_model(spark, path, "quality", settings, arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        settings, arrays = read_model(spark, path, "quality")
        index = RandomIndex(**settings["index"])
        vectors = arrays.pop("vectors")
        return cls(
            index, vectors, Network(**arrays, temperature=settings["temperature"])
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    index: RandomIndex = RandomIndex(),
    *,
    sample_size: int = 20_000,
    hidden_units: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit word vectors on all ``docs``, and the network on a hash-based sample of up to ``sample_size`` labelled docs.

    ``labels`` assigns each id 1 for high quality or 0 for low quality. Null ids and labels are ignored, and multiple
    labels for one id are averaged. If there are no labels, the model scores every text 0.5.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitized_text_col(text_column).alias("text")
    )
    vectors = learn_word_vectors(texts, index)

    def pool_vectors(batch: pa.Array) -> list[pa.Array]:
        return [_matrix_to_lists(index.pool(vectors, batch))]

    valid_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).cast("double").alias("target"),
    ).dropna()
    train_labels = aggregate(valid_labels, ["id"], target="avg(target)").join(
        texts, "id", "left_semi"
    )
    train_labels = F.broadcast(
        sample_by_hash(materialize(train_labels), "id", sample_size)
    )
    examples = with_kernel_columns(
        texts.join(train_labels, "id"),
        F.col("text"),
        pool_vectors,
        "inputs array<float>",
    )
    # Deduplicate to one training example per id.
    sample = (
        aggregate(examples, ["id", "target"], inputs="min(inputs)")
        .toArrow()
        .sort_by("id")
    )
    inputs = _lists_to_matrix(sample["inputs"], index.pooled_width)
    return QualityModel(
        index, vectors, fit_network(inputs, sample["target"].to_numpy(), hidden_units)
    )


def learn_word_vectors(
    docs: DataFrame, index: RandomIndex = RandomIndex(), *, text_column: str = "text"
) -> np.ndarray:
    """Learn a vector for each row of ``index`` from the full corpus. Only that table is collected to the driver."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((index.rows, index.dimensions), np.int64)
        index_vectors = index.index_vectors()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                index.add_contexts(sums, index_vectors, batch["text"][row_slice])
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, _matrix_to_lists(sums[nonzero_rows])],
            names=["token", "sums"],
        )

    partial_sums = map_batches(
        docs.select(sanitized_text_col(text_column).alias("text")),
        sum_contexts,
        "token long, sums array<long>",
    )
    sum_exprs = ", ".join(
        f"sum(sums[{dimension}])" for dimension in range(index.dimensions)
    )
    table = aggregate(partial_sums, ["token"], sums=f"array({sum_exprs})").toArrow()
    sums = np.zeros((index.rows, index.dimensions), np.int64)
    sums[table["token"].to_numpy()] = _lists_to_matrix(table["sums"], index.dimensions)
    return index.finish(sums)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, and ``predicted``, which is 1 if ``score >= 0.5``.

    Texts are never truncated. Null, empty and blank texts are all scored as having no words. Duplicate rows get the
    same score, and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_kernel_columns(
        docs,
        sanitized_text_col(text_column),
        model.predict,
        "score double, predicted int",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Keep the rows that :func:`score_quality` classifies as high quality, leaving all columns unchanged."""
    wrapped = docs.select(
        F.struct("*").alias("given"), quoted_col(text_column).alias("text")
    )
    return score_quality(wrapped, model).filter("predicted = 1").select("given.*")


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lists_to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, width)

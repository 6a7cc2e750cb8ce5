"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

A word's score for a label is the sum of its feature weights. Sequences are stored as rows of a ragged array.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from adswing.llm.kernels.arrays import lengths_to_offsets, owners

_LEARNING_RATE = 0.15


class SequenceBatch(NamedTuple):
    """Sequences of ``words`` from a vocabulary of ``size`` entries. Entry ``holders[i]`` has feature ``features[i]``."""

    words: np.ndarray
    offsets: np.ndarray
    size: int
    holders: np.ndarray
    features: np.ndarray


@dataclass
class Crf:
    """A CRF with emission ``weights`` (label by feature) and label-to-label ``transitions``, both in log space."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole sequence."""
        alpha, emissions, beta = self._forward_backward(batch)
        return _normalise_rows(alpha * emissions * beta)

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients: observed minus expected feature and transition counts."""
        alpha, emissions, beta = self._forward_backward(batch)
        observed = np.eye(len(self.transitions), dtype=emissions.dtype)[labels]
        residuals = observed - _normalise_rows(alpha * emissions * beta)
        word_grads = (
            np.bincount(batch.words, residual, batch.size) for residual in residuals.T
        )
        feature_grads = [
            np.bincount(batch.features, row[batch.holders], self.weights.shape[1])
            for row in word_grads
        ]

        edges = np.flatnonzero(np.diff(owners(batch.offsets)) == 0)
        exp_transitions = np.exp(self.transitions)
        source = (alpha * emissions)[edges]
        target = (emissions * beta)[edges + 1]
        target /= ((source @ exp_transitions) * target).sum(axis=1, keepdims=True)
        return np.array(feature_grads), observed[edges].T @ observed[
            edges + 1
        ] - exp_transitions * (source.T @ target)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward messages, emission potentials and backward messages for each word."""
        scores = np.array(
            [
                np.bincount(batch.holders, row.take(batch.features), batch.size)
                for row in self.weights
            ]
        )
        emissions = (
            np.exp(scores - scores.max(axis=0))
            .T.astype(self.weights.dtype, order="C")
            .take(batch.words, axis=0)
        )
        exp_transitions = np.exp(self.transitions)
        rev_offsets = batch.offsets[-1] - batch.offsets[::-1]
        return (
            _forward_messages(emissions, batch.offsets, exp_transitions),
            emissions,
            _forward_messages(emissions[::-1], rev_offsets, exp_transitions.T)[::-1],
        )


def train_crf(
    batches: Iterable[tuple[SequenceBatch, np.ndarray]], labels: int, features: int
) -> Crf:
    """Maximise the conditional likelihood with AdaGrad, taking one step per batch of labelled sequences."""
    model = Crf(
        np.zeros((labels, features), np.float32), np.zeros((labels, labels), np.float32)
    )
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for batch, targets in batches:
        # Each batch uses only a small subset of the features; the rest have zero gradient.
        active_ids, local_ids = np.unique(batch.features, return_inverse=True)
        batch_model = Crf(model.weights[:, active_ids], model.transitions)
        gradients = batch_model.gradients(batch._replace(features=local_ids), targets)
        for parameter, accumulator, columns, gradient in zip(
            parameters, accumulators, (active_ids, slice(None)), gradients
        ):
            accumulator[:, columns] += gradient**2
            parameter[:, columns] += (
                _LEARNING_RATE * gradient / np.sqrt(accumulator[:, columns])
            )
    return model


def _forward_messages(
    emissions: np.ndarray, offsets: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Run the forward pass. Words are packed in time-major order, so each step advances all sequences at once."""
    lengths = np.diff(offsets)
    sequence_ids = owners(offsets)
    positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(positions))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[positions] + length_ranks[sequence_ids]
    word_indices = np.empty_like(packed_indices)
    word_indices[packed_indices] = np.arange(len(packed_indices))

    packed = emissions.take(word_indices, axis=0)
    messages = np.ones_like(packed)
    row_sums = exp_transitions.sum(axis=1, keepdims=True)
    step_offsets = step_offsets.tolist()
    for prev_start, start, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        active = slice(prev_start, prev_start + stop - start)
        beliefs = messages[active] * packed[active]
        np.divide(
            beliefs.dot(exp_transitions),
            beliefs.dot(row_sums),
            out=messages[start:stop],
        )
    return messages.take(packed_indices, axis=0)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.dot(np.ones((rows.shape[1], 1), rows.dtype))

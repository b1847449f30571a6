"""A small gated-attention network that scores a bag of passages.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018):

    h = tanh(W x)                                    one encoding per passage
    a = softmax(w . (tanh(V h) * sigmoid(U h)))      attention weights over a document's passages
    p = sigmoid(c . sum(a h))                        the probability of label 1

``x`` concatenates a passage's standardized features with the mean embedding of its hashed words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starforge.llm.arrays import get_parent_indices, sum_lists
from starforge.llm.passages import N_FEATURES, WORD_BUCKETS, PassageBags

_EMBEDDING, _ENCODING, _GATES = 4, 24, 12

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per document, the rest per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Model weights, plus the mean (``centre``) and scale (``spread``) that standardize features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def untrained(cls, bags: PassageBags, rng: np.random.Generator) -> AttentionNetwork:
        """Initialize a network with random weights and feature scaling fitted to ``bags``."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "embedding": np.zeros((WORD_BUCKETS, _EMBEDDING)),
            "encoder": init_weights(N_FEATURES + _EMBEDDING, _ENCODING),
            "encoder_bias": np.zeros(_ENCODING),
            "content": init_weights(_ENCODING, _GATES),
            "gate": init_weights(_ENCODING, _GATES),
            "attention": init_weights(_GATES),
            "classifier": init_weights(_ENCODING),
            "classifier_bias": np.zeros(1),
        }
        feature_means = bags.features.mean(axis=0, dtype=np.float64)
        return cls(
            weights, feature_means, bags.features.std(axis=0, dtype=np.float64) + 0.05
        )

    def evaluate(self, bags: PassageBags) -> ForwardPass:
        """Run the forward pass: encode passages, apply attention pooling and score each document."""
        weights = self.weights
        doc_indices = get_parent_indices(bags.bounds)
        embedding_sums = sum_lists(
            weights["embedding"].take(bags.buckets, axis=0), bags.word_bounds
        )
        scaled_features = (bags.features - self.centre) / self.spread
        inputs = np.hstack([scaled_features, embedding_sums / _word_counts(bags)])
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])

        contents = np.tanh(encodings @ weights["content"])
        gates = _sigmoid(encodings @ weights["gate"])
        attn_logits = (contents * gates) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits
            - np.maximum.reduceat(attn_logits, bags.bounds[:-1])[doc_indices]
        )
        attention = exp_logits / sum_lists(exp_logits, bags.bounds)[doc_indices]

        pooled = sum_lists(attention[:, None] * encodings, bags.bounds)
        scores = _sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])
        return ForwardPass(
            inputs, encodings, contents, gates, attention, pooled, scores
        )

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy loss. ``grad_x`` is its gradient w.r.t. ``x``."""
        weights = self.weights
        doc_indices = get_parent_indices(bags.bounds)
        inputs, encodings, contents, gates, attention, pooled, scores = self.evaluate(
            bags
        )

        grad_logit = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["classifier"])[doc_indices]
        grad_attn_logit = attention * (
            grad_pooled * (encodings - pooled[doc_indices])
        ).sum(axis=1)
        grad_product = np.outer(grad_attn_logit, weights["attention"])
        grad_content = grad_product * gates * (1 - contents**2)
        grad_gate = grad_product * contents * gates * (1 - gates)
        grad_encoding = (1 - encodings**2) * (
            attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_embedding_sums = (
            grad_encoding @ weights["encoder"][N_FEATURES:].T / _word_counts(bags)
        )
        grad_embedding = [
            np.bincount(
                bags.buckets, np.repeat(column, np.diff(bags.word_bounds)), WORD_BUCKETS
            )
            for column in grad_embedding_sums.T
        ]
        return {
            "embedding": np.column_stack(grad_embedding),
            "encoder": inputs.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": encodings.T @ grad_content,
            "gate": encodings.T @ grad_gate,
            "attention": (contents * gates).T @ grad_attn_logit,
            "classifier": pooled.T @ grad_logit,
            "classifier_bias": grad_logit.sum(keepdims=True),
        }


def train(bags: PassageBags, labels: np.ndarray, steps: int) -> AttentionNetwork:
    """Train a network with mini-batch Adam, linear learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(bags, rng)
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        bias_correction = (1 - _SQUARES_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(
            bags.take(batch_indices), labels[batch_indices]
        ).items():
            gradient = gradient + _WEIGHT_DECAY * network.weights[name]
            first_moments[name] += (1 - _MOMENTUM) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARES_MOMENTUM) * (
                gradient**2 - second_moments[name]
            )
            network.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def _word_counts(bags: PassageBags) -> np.ndarray:
    return np.maximum(np.diff(bags.word_bounds), 1)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

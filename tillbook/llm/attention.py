"""Gated attention pooling over the passages of a document (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillbook.llm.passages import FEATURE_COUNT, PassageBags

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_TRAINING_STEPS = 1_200
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage, the last two per document."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Document classifier that scores the attention-weighted sum of passage encodings."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 0) -> AttentionModel:
        """Return a newly initialised model, which scores every document 0.5."""
        rng = np.random.default_rng(seed)

        def lecun_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            {
                "encoder": lecun_normal(FEATURE_COUNT, _ENCODING_SIZE),
                "encoder_bias": np.zeros(_ENCODING_SIZE),
                "signal": lecun_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
                "gate": lecun_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
                "attention": lecun_normal(_ATTENTION_SIZE),
                "output": np.zeros(_ENCODING_SIZE),
                "output_bias": np.zeros(1),
            }
        )

    @classmethod
    def fit(
        cls, bags: PassageBags, labels: np.ndarray, seed: int = 0
    ) -> AttentionModel:
        """Train on document-level labels, minimising the logistic loss with Adam."""
        model = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        exp_avg = dict.fromkeys(model.weights, 0.0)
        exp_avg_sq = dict.fromkeys(model.weights, 0.0)
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(bags), size=_BATCH_SIZE)
            lr = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                bags.take(batch_idx), labels[batch_idx]
            ).items():
                gradient = gradient + _WEIGHT_DECAY * model.weights[name]
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
                model.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return model

    def apply(self, bags: PassageBags) -> Activations:
        weights = self.weights
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoded @ weights["signal"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (signal * gate) @ weights["attention"]
        attention = np.exp(
            logits - bags.each(np.maximum.reduceat(logits, bags.offsets[:-1]))
        )
        attention /= bags.each(bags.total(attention))
        pooled = bags.total(attention[:, None] * encoded)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, signal, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each weight."""
        weights = self.weights
        encoded, signal, gate, attention, pooled, scores = self.apply(bags)
        grad_output = (scores - labels) / len(labels)
        grad_pooled = bags.each(np.outer(grad_output, weights["output"]))
        grad_logits = attention * (grad_pooled * (encoded - bags.each(pooled))).sum(
            axis=1
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_signal = grad_product * gate * (1 - signal**2)
        grad_gate = grad_product * signal * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            attention[:, None] * grad_pooled
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "signal": encoded.T @ grad_signal,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (signal * gate),
            "output": grad_output @ pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

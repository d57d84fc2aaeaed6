"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from __future__ import annotations

import math

import numpy as np

from skyledger.llm.training import Adam, log_softmax, sigmoid

_CONTEXT_BATCH_SIZE = 512


class LogBilinear:
    """Predicts the next symbol's embedding as a linear function of the previous two embeddings.

    A symbol's logit is its bias plus the dot product of its target embedding with the prediction.
    A context `(prev2, prev1)` is encoded as `prev2 * num_symbols + prev1`.
    """

    def __init__(self, num_symbols: int, dimensions: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.symbols = num_symbols
        self.context_vectors = init_weights(num_symbols, dimensions)
        self.position_maps = init_weights(2 * dimensions, dimensions)
        self.target_vectors = init_weights(num_symbols, dimensions)
        self.bias = np.zeros(num_symbols, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.context_vectors,
            self.position_maps,
            self.target_vectors,
            self.bias,
        ]

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Return one row of natural log probabilities per context, normalised over all symbols."""
        return log_softmax(self._forward(contexts, np.float64)[-1])

    def gradients(
        self,
        contexts: np.ndarray,
        observed: np.ndarray,
        noise: np.ndarray,
        noise_rates: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the gradients of the logistic loss for classifying symbols as observed or noise.

        `observed` and `noise` are weights indexed by context and symbol. `noise_rates` is the
        expected number of noise samples of each symbol per observation.
        """
        history, inputs, predicted, logits = self._forward(contexts, self.bias.dtype)
        logit_grad = (observed + noise) * sigmoid(
            logits - np.log(noise_rates)
        ) - observed
        predicted_grad = logit_grad @ self.target_vectors
        input_grad = (predicted_grad @ self.position_maps.T).reshape(history.size, -1)
        context_grad = (
            np.eye(self.symbols, dtype=logit_grad.dtype)[history.ravel()].T @ input_grad
        )
        return [
            context_grad,
            inputs.T @ predicted_grad,
            logit_grad.T @ predicted,
            logit_grad.sum(0),
        ]

    def fit(
        self,
        counts: np.ndarray,
        noise_samples: int,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on context-by-symbol trigram `counts` for at least `steps` steps in full epochs."""
        totals = counts.sum(axis=1, keepdims=True)
        contexts = np.flatnonzero(totals)
        if not len(contexts):
            return
        unigram_probs = (counts.sum(axis=0) + 1) / (totals.sum() + self.symbols)
        self.bias[:] = np.log(unigram_probs)
        noise_rates = (noise_samples * unigram_probs).astype(np.float32)
        num_batches = math.ceil(len(contexts) / _CONTEXT_BATCH_SIZE)
        num_epochs = math.ceil(steps / num_batches)
        scale = num_batches / totals.sum()
        optimiser = Adam(self.parameters(), rate=0.01, steps=num_epochs * num_batches)
        for _ in range(num_epochs):
            for batch in np.array_split(rng.permutation(contexts), num_batches):
                # All occurrences of a context share the same noise samples.
                noise = np.zeros((len(batch), self.symbols), np.float32)
                noise_ids = rng.choice(
                    self.symbols, (len(batch), noise_samples), p=unigram_probs
                )
                np.add.at(
                    noise,
                    (np.arange(len(batch))[:, None], noise_ids),
                    totals[batch] * scale,
                )
                observed = (counts[batch] * scale).astype(np.float32)
                optimiser.descend(self.gradients(batch, observed, noise, noise_rates))

    def _forward(self, contexts: np.ndarray, dtype: type) -> tuple[np.ndarray, ...]:
        history = np.column_stack(np.divmod(contexts, self.symbols))
        inputs = self.context_vectors[history].reshape(len(contexts), -1).astype(dtype)
        predicted = inputs @ self.position_maps
        return history, inputs, predicted, predicted @ self.target_vectors.T + self.bias

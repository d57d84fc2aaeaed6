"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Each window passes through convolutions of several
kernel widths, global max pooling and a softmax layer. A text's probabilities are the mean over all
its windows, weighted by each window's letter count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    substr,
    xxhash64,
)

from skyledger.llm.batches import map_texts, offsets, places, struct_array, encode_utf8
from skyledger.llm.training import Adam, distinct_sample, log_softmax
from skyledger.operators.joins import unique_column_name

UNDETERMINED = "und"
WINDOW = 64
KERNEL_WIDTHS = (2, 3, 5)
NUM_FILTERS = 16

# Windows overlap so that no filter misses a byte n-gram at a window boundary.
_STRIDE = WINDOW - max(KERNEL_WIDTHS) + 1
_WINDOW_BATCH_SIZE = 128
_WINDOWS_PER_EXAMPLE = 3


class ByteNetwork:
    """CNN with one filter weight per offset and byte value, so convolution is a sum of lookups."""

    def __init__(self, languages: Sequence[str], rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.languages = list(languages)
        self.filters = [
            init_weights(width, 256, NUM_FILTERS) for width in KERNEL_WIDTHS
        ]
        self.output = init_weights(len(KERNEL_WIDTHS) * NUM_FILTERS, len(languages))
        self.bias = init_weights(len(languages))

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        feature_maps = self._convolve(windows)
        pooled, logit_grad = self._classify(feature_maps)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grad @ self.output.T) * (pooled > 0), len(KERNEL_WIDTHS)
        )
        filter_grads = [np.zeros_like(filters) for filters in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad, (input_bytes, np.arange(NUM_FILTERS)), pooled_grad
                )
        return [*filter_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letter.true_count:
            windows, window_offsets = extract_windows(
                encode_utf8(texts.filter(has_letter))
            )
            batches = np.split(
                windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
            )
            window_probs = np.concatenate(
                [self.probabilities(batch) for batch in batches]
            )
            letter_counts = (
                (windows >= ord("a")) & (windows <= ord("z")) | (windows > 127)
            ).sum(axis=1)
            totals = np.add.reduceat(
                window_probs * letter_counts[:, None], window_offsets
            )
            rows = np.flatnonzero(has_letter)
            label_ids[rows], scores[rows] = totals.argmax(axis=1), totals.max(
                axis=1
            ) / totals.sum(axis=1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang_pred=label_names.take(label_ids), score=scores)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, with shape (positions, windows, filters)."""
        byte_values = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for filters in self.filters:
            num_positions = WINDOW - len(filters) + 1
            feature_map = filters[0].take(byte_values[:num_positions], axis=0)
            for offset in range(1, len(filters)):
                feature_map += filters[offset].take(
                    byte_values[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        return pooled, np.exp(log_softmax(pooled @ self.output + self.bias))


def extract_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded windows covering each text, and its first window's index."""
    counts = np.array([len(text) // _STRIDE + 1 for text in texts])
    sizes = (counts - 1) * _STRIDE + WINDOW
    padded = b"".join(
        (b" " + text).ljust(size) for text, size in zip(texts, sizes)
    ).lower()
    starts = np.repeat(offsets(sizes)[:-1], counts) + places(counts) * _STRIDE
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW)[starts]
    return windows, offsets(counts)[:-1]


def train_language_id(
    docs: DataFrame, max_windows: int = 60_000, steps: int = 700, seed: int = 0
) -> ByteNetwork:
    """Train a network to predict `lang` from `text`, sampling at most `max_windows` windows.

    Each row contributes three candidate windows at offsets derived from a hash of its text. Rows
    with a null `lang` or no letters are ignored; if no rows remain, the network has no languages.
    """
    text_bytes = col("text").cast("binary")
    max_start = greatest(octet_length("text") - WINDOW + 1, lit(1))
    start = pmod(xxhash64("text", "draw", lit(seed)), max_start).cast("int") + 1
    labelled_df = docs.filter(col("lang").isNotNull())
    candidates_df = (
        labelled_df.filter(col("text").rlike(r"\p{L}"))
        .select(
            "lang", "text", explode(lit([*range(_WINDOWS_PER_EXAMPLE)])).alias("draw")
        )
        .select("lang", substr(text_bytes, start, lit(WINDOW)).alias("window"))
    )
    expected_count = _WINDOWS_PER_EXAMPLE * labelled_df.count()
    sample = distinct_sample(candidates_df, max_windows, expected_count).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(languages, rng)
    if len(languages) > 1:
        padded = b"".join(
            window.ljust(WINDOW) for window in sample["window"].to_pylist()
        ).lower()
        _fit(
            network,
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW),
            labels,
            steps,
            rng,
        )
    return network


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and its probability `score` for each full `text`, without a shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the network has
    no languages. Ties are broken by language name. All rows are preserved, and existing `lang_pred`
    and `score` columns are overwritten.
    """
    prediction_col = unique_column_name(docs, "language")
    columns = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(prediction_col, _predict_language(network))
        .withColumns(columns)
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    network: ByteNetwork,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all languages the network was trained on. Rows are not modified.
    """
    prediction_col = unique_column_name(docs, "language")
    is_allowed = col(prediction_col)["lang_pred"].isin(
        list(languages or network.languages)
    )
    is_confident = col(prediction_col)["score"] >= min_score
    return (
        docs.withColumn(prediction_col, _predict_language(network))
        .filter(is_allowed & is_confident)
        .drop(prediction_col)
    )


def _predict_language(network: ByteNetwork) -> Column:
    return map_texts(network.predict, "lang_pred string, score double", "text")


def _fit(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    optimiser = Adam(network.parameters(), rate=0.02, steps=steps)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_WINDOW_BATCH_SIZE)
        # Randomly mask the ends of some windows with spaces so the network handles short texts.
        lengths = rng.integers(8, 2 * WINDOW, size=(len(batch_indices), 1))
        batch = np.where(
            np.arange(WINDOW) < lengths, windows[batch_indices], np.uint8(ord(" "))
        )
        optimiser.descend(network.gradients(batch, labels[batch_indices]))

"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages. A small network encodes each passage from character, word
length, hashed word and repetition features. Gated attention, learned from document labels alone,
weights the passages, and the weighted mean of their encodings is scored. One low-quality passage
can therefore determine the score of a long text, and the attention weights locate it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.learning import (
    Adam,
    Parameters,
    SampleLimits,
    sigmoid,
    training_sample,
)
from shelfwise.llm.texts import (
    NON_WHITESPACE,
    TokenizedTexts,
    run_ids,
    run_positions,
    to_struct_array,
    run_offsets,
    apply_text_kernel,
)

SAMPLE_LIMITS = SampleLimits(documents=10_000, text_bytes=24 << 20)
PASSAGE_WORDS = 40

_RESULT_SCHEMA = (
    "quality double, key_passage struct<start long, end long, attention double>"
)
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(char.encode() for char in " \n" + string.punctuation),
    *(
        range(low, high)
        for low, high in ((0x80, 0xC0), (0xC0, 0xE0), (0xE0, 0xF0), (0xF0, 0x100))
    ),
    range(0x80),
]
_CLASS_OF_BYTE = bytes(
    next(class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_WORD_LENGTHS, _WORD_BUCKETS = 12, 64
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + 3
_ENCODING, _ATTENTION = 32, 16
_STEPS = 600
_BATCH_DOCUMENTS = 64
_RATE = 0.01
_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Network ``parameters``, with the ``center`` and ``spread`` used to standardize features."""

    parameters: Parameters
    center: np.ndarray
    spread: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SAMPLE_LIMITS,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on a sample of the documents labeled 0 or 1, capped by ``limits``.

    Passage features are extracted in Spark, so no text is collected to the driver. If there are no
    usable labels, every text with at least one word scores 0.5.
    """
    sample = training_sample(docs, labels, label_col, limits)
    bags = apply_text_kernel(
        sample, _extract_features, "n_passages long, features binary"
    )
    bags = bags.drop("text").toArrow().sort_by("draw")
    bags = bags.filter(bags["n_passages"].to_numpy() > 0)
    features = np.frombuffer(b"".join(bags["features"].to_pylist()), np.float16)
    features = features.reshape(-1, NUM_FEATURES).astype(np.float32)
    return _train(
        features, bags["n_passages"].to_numpy(), bags["label"].to_numpy(), seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and the highest-attention ``key_passage`` to ``docs``.

    The full text is split evenly into passages of at most 40 words. The key passage spans the code
    points ``[start, end)``; ties go to the first passage.

    Text that is null or has no words scores 0 and has a null key passage. Rows are scored
    independently, existing output columns are replaced, and empty input returns an empty DataFrame.
    """
    return apply_text_kernel(docs, partial(_score, model), _RESULT_SCHEMA)


class GatedAttention:
    """A forward pass over non-empty bags, each given as consecutive rows of ``inputs``."""

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self._parameters = parameters
        self._inputs = inputs
        self._bag = run_ids(bag_sizes)
        self._starts = run_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(
            inputs @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = 0.5 + 0.5 * np.tanh(self._encoded @ parameters["gate"] / 2)

        relevance = (self._content * self._gate) @ parameters["relevance"]
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, self._starts)[self._bag]
        )
        self.attention = exp_relevance / self._per_bag(exp_relevance)[self._bag]
        self._pooled = self._per_bag(self.attention[:, None] * self._encoded)
        self.scores = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        parameters = self._parameters
        content = self._content
        gate = self._gate
        grad_logit = (self.scores - labels.astype(self.scores.dtype)) / len(labels)
        grad_pooled = np.outer(grad_logit[self._bag], parameters["output"])
        weighted_grad = self.attention * (grad_pooled * self._encoded).sum(axis=1)
        grad_relevance = (
            weighted_grad - self.attention * self._per_bag(weighted_grad)[self._bag]
        )
        grad_product = np.outer(grad_relevance, parameters["relevance"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (1 - self._encoded**2) * (
            self.attention[:, None] * grad_pooled
            + grad_content @ parameters["content"].T
            + grad_gate @ parameters["gate"].T
        )
        return {
            "encoder": self._inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "relevance": (content * gate).T @ grad_relevance,
            "output": self._pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _per_bag(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)


def init_parameters(rng: np.random.Generator) -> Parameters:
    """Initialize parameters so that attention is uniform and every bag scores 0.5."""

    def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.standard_normal((fan_in, fan_out), np.float32) * (0.5 / fan_in**0.5)

    return {
        "encoder": init_weights(NUM_FEATURES, _ENCODING),
        "encoder_bias": np.zeros(_ENCODING, np.float32),
        "content": init_weights(_ENCODING, _ATTENTION),
        "gate": init_weights(_ENCODING, _ATTENTION),
        "relevance": np.zeros(_ATTENTION, np.float32),
        "output": np.zeros(_ENCODING, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _train(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)
    parameters = init_parameters(rng)
    if not len(labels):
        return QualityModel(parameters, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + np.float32(0.05)
    bag_offsets = run_offsets(bag_sizes)
    optimiser = Adam(parameters)
    for step in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_DOCUMENTS)
        inputs = (
            features[run_positions(bag_sizes[batch], bag_offsets[batch])] - mean
        ) / scale
        gradients = GatedAttention(parameters, inputs, bag_sizes[batch]).gradients(
            labels[batch]
        )
        regularized_grads = {
            name: grad + _DECAY * parameters[name] for name, grad in gradients.items()
        }
        optimiser.step(regularized_grads, _RATE * (1 - step / _STEPS))
    return QualityModel(parameters, mean, scale)


class _Passages:
    """Passages of a batch of texts. Passage ``p`` has ``n_words[p]`` words from ``first[p]`` on."""

    def __init__(self, column: pa.Array) -> None:
        self.words = words = TokenizedTexts(column, NON_WHITESPACE)
        self.sizes = -(-words.counts // PASSAGE_WORDS)
        self.rows = rows = run_ids(self.sizes)
        word_offsets = (
            run_positions(self.sizes) * words.counts[rows] // self.sizes[rows]
        )
        self.first = words.offsets[rows] + word_offsets
        self.n_words = np.diff(self.first, append=len(words))
        self.starts = words.starts[self.first]
        self.ends = words.ends[self.first + self.n_words - 1]

    def features(self) -> np.ndarray:
        """Return relative frequencies, square-rooted so common characters don't swamp rare ones."""
        words = self.words
        passage_ids = run_ids(self.n_words)
        hashes = (words.hashes() >> np.uint64(32)).view(np.int64)
        lengths = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
        word_keys = passage_ids << 32 | hashes
        repeat_masks = [
            np.diff(keys, prepend=-1) == 0 for keys in (word_keys, np.sort(word_keys))
        ]
        word_counts = np.column_stack(
            [
                self._histograms(passage_ids, lengths, _WORD_LENGTHS),
                self._histograms(passage_ids, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
                *(
                    np.bincount(passage_ids[mask], minlength=len(self.rows))
                    for mask in repeat_masks
                ),
            ]
        )
        fill_ratio = self.n_words / PASSAGE_WORDS
        ratios = [self._characters(), word_counts / self.n_words[:, None], fill_ratio]
        return np.sqrt(np.column_stack(ratios), dtype=np.float32)

    def _characters(self) -> np.ndarray:
        """Return the relative frequency of each byte class per passage.

        Whitespace between passages is counted in an extra row, which is dropped.
        """
        num_passages = len(self.rows)
        num_classes = len(_BYTE_CLASSES)
        classes = np.frombuffer(
            self.words.texts.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
        )
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        segment_rows = np.full(2 * num_passages + 1, num_passages)
        segment_rows[1::2] = np.arange(num_passages)
        bin_ids = np.repeat(
            segment_rows * num_classes,
            np.diff(boundaries, prepend=0, append=len(classes)),
        )
        bin_ids += classes
        counts = np.bincount(
            bin_ids, minlength=(num_passages + 1) * num_classes
        ).reshape(-1, num_classes)
        return counts[:num_passages] / (self.ends - self.starts)[:, None]

    def _histograms(
        self, passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(self.rows) * num_bins
        )
        return counts.reshape(-1, num_bins)


def _extract_features(texts: pa.Array) -> pa.StructArray:
    passages = _Passages(texts)
    bags = np.split(
        passages.features().astype(np.float16), run_offsets(passages.sizes)[1:-1]
    )
    return to_struct_array(
        n_passages=passages.sizes, features=pa.array([bag.tobytes() for bag in bags])
    )


def _score(model: QualityModel, texts: pa.Array) -> pa.StructArray:
    passages = _Passages(texts)
    has_words = passages.sizes > 0
    bag_sizes = passages.sizes[has_words]
    inputs = (passages.features() - model.center) / model.spread
    network = GatedAttention(model.parameters, inputs, bag_sizes)
    quality = np.zeros(len(texts))
    quality[has_words] = network.scores

    top_idx = np.lexsort((-network.attention, passages.rows))[
        run_offsets(bag_sizes)[:-1]
    ]
    byte_offsets = [passages.starts[top_idx], passages.ends[top_idx]]
    start, end = passages.words.texts.characters_before(
        passages.rows[top_idx], byte_offsets
    )
    key_passages = to_struct_array(
        start=start, end=end, attention=network.attention[top_idx].astype(np.float64)
    )
    return to_struct_array(
        quality=quality,
        key_passage=key_passages.take(
            pa.array(has_words.cumsum() - 1, mask=~has_words)
        ),
    )

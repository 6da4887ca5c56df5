"""MinHash signatures, LSH bands and odd sketches for word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for every sample. Equal
samples cancel in the XOR of two sketches, so its population count measures only the samples that
differ. It is therefore most precise for the similar pairs that matter here, at two bits per sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from shelfwise.llm.texts import (
    NON_WHITESPACE,
    TokenizedTexts,
    mix64,
    run_positions,
    to_struct_array,
    run_offsets,
)
from shelfwise.operators.arrow import to_packed, to_vectors

SIGNATURE_SCHEMA = "n_shingles long, bands array<long>, sketch binary"
_BITS_PER_SAMPLE = 2


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose shingle sets meet a Jaccard similarity ``threshold``.

    Shingles are ``shingle_words`` words long. Band size and sketch tolerance are derived from
    ``miss_rate``, the approximate false negative rate of each filter for pairs exactly at the
    threshold. The rate is much lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, threshold and miss_rate shares"
            )
        if self.samples < 32 or self.samples % 32:
            raise ValueError("samples must be a multiple of 32")

    @property
    def band_samples(self) -> int:
        """The largest band size that satisfies ``miss_rate``, giving the fewest false positives."""
        miss_rates = {
            n: (1 - self.threshold**n) ** (self.samples // n)
            for n in range(1, self.samples)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.miss_rate), default=1
        )

    @property
    def sketch_bits(self) -> int:
        return _BITS_PER_SAMPLE * self.samples

    @property
    def max_distance(self) -> int:
        """A probabilistic upper bound on the sketch Hamming distance of a matching pair."""
        num_bits = self.sketch_bits
        flips = 2 * self.samples * (1 - self.threshold)
        slope = math.exp(-2 * flips / num_bits)
        sampling_var = slope**2 * 2 * flips * self.threshold
        collision_var = num_bits / 4 * (1 - slope**2) - flips * slope**2
        margin = NormalDist().inv_cdf(1 - self.miss_rate) * math.sqrt(
            sampling_var + collision_var
        )
        return math.ceil(num_bits / 2 * (1 - slope) + margin)

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute the distinct shingle count, band hashes and odd sketch for each text."""
        words = TokenizedTexts(texts, NON_WHITESPACE)
        shingle_sets = self._sets(words, words.shingles(self.shingle_words))
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        minima = np.zeros((len(texts), self.samples), np.uint64)
        minima[sizes > 0] = self._minima(
            np.concatenate(shingle_sets), run_offsets(sizes[sizes > 0])[:-1]
        )
        samples = mix64(
            minima << np.uint64(32) | np.arange(self.samples, dtype=np.uint64)
        )

        band_size = self.band_samples
        banded = samples[:, : self.samples // band_size * band_size].reshape(
            len(texts), -1, band_size
        )
        bands = banded.sum(axis=2).view(np.int64)

        num_bits = self.sketch_bits
        bit_indices = (samples % np.uint64(num_bits)).view(
            np.int64
        ) + num_bits * np.arange(len(texts))[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * num_bits).astype(
                np.uint8
            )
            & 1
        )
        sketches = np.packbits(parity).reshape(len(texts), -1)
        return to_struct_array(
            n_shingles=sizes, bands=to_vectors(bands), sketch=to_packed(sketches)
        )

    def full_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as dense, collision-free integer IDs.

        The texts must contain words.
        """
        words = TokenizedTexts(texts, NON_WHITESPACE)
        word_ids = words.numbers()
        remaining_words = words.left_in_text()
        shingles = word_ids
        for step in range(1, self.shingle_words):
            extended = shingles << 32
            extended[:-step] |= (word_ids[step:] + 1) * (remaining_words[:-step] > step)
            shingles = np.unique(extended, return_inverse=True)[1]
        return self._sets(words, shingles)

    def are_linked(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic to avoid rounding errors."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return intersection_sizes * denominator >= union_sizes * numerator

    def _sets(self, words: TokenizedTexts, word_values: np.ndarray) -> list[np.ndarray]:
        """Return the distinct ``word_values`` at each text's shingle start positions."""
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        values = word_values[run_positions(counts, words.offsets[:-1])]
        shingle_sets = []
        for run in np.split(values, run_offsets(counts)[1:-1]):
            run.sort()
            shingle_sets.append(np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]))
        return shingle_sets

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each text's minimum hash under every permutation.

        Multiplying by an odd number permutes odd 32-bit values in one vector instruction.
        """
        values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, minima_row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=minima_row
            )
        return minima.T


def sketch_distances(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> np.ndarray:
    """Compute pairwise Hamming distances between sketches stored as rows of 64-bit words."""
    distances = np.zeros((len(left_sketches), len(right_sketches)), np.int32)
    for left, right in zip(left_sketches.T, np.ascontiguousarray(right_sketches.T)):
        distances += np.bitwise_count(left[:, None] ^ right)
    return distances

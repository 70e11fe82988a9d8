"""Word shingling, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit of a bitmap per MinHash sample.
Samples shared by two sets cancel in the XOR of their bitmaps, so every bit measures the
difference between the sets. This makes the estimate precise at high similarity.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from tidegauge.llm import arrays
from tidegauge.llm.texts import NON_BLANK_RUNS, Texts

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, parities array<long>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words is a single shingle, and a text without words has none.
    """
    words = texts.words(NON_BLANK_RUNS)
    codes, vocabulary = words.spellings.encoded()
    unique_words = vocabulary.to_arrow().to_numpy(zero_copy_only=False)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    hashes = np.zeros(len(codes) + (len(texts) + 1) * width, np.uint64)
    hashes[arrays.concat_ranges(starts, words.counts)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[codes]
    shingles = np.zeros(len(hashes) - width, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
            offset : offset - width
        ]
    shingles = arrays.mix64(shingles)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        arrays.distinct(shingles[i : i + n])
        for i, n in zip(starts, counts, strict=True)
    ]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between odd sketches stored along the last axis."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)


@dataclass(frozen=True)
class Sketcher:
    """Sketch parameters, including the maximum Hamming distance for a candidate pair."""

    width: int
    bands: int
    band_samples: int
    samples: int
    bits: int
    max_differing_bits: int

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        width: int,
        miss: float,
        band_samples: int = 5,
        bits: int = 512,
    ) -> Self:
        """Choose parameters so the bands and the sketches each have a false negative rate of at
        most ``miss`` for pairs exactly at ``similarity``. More similar pairs have a lower rate.
        """
        band_miss_rate = max(1 - similarity**band_samples, miss)
        n_bands = math.ceil(math.log(miss) / math.log(band_miss_rate))
        n_samples = max(n_bands * band_samples, 192)
        tail_probs = np.cumsum(
            _hamming_distance_pmf(similarity, n_samples, bits)[::-1]
        )[::-1]
        return cls(
            width,
            n_bands,
            band_samples,
            n_samples,
            bits,
            int((tail_probs > miss).sum()) - 1,
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / self.bits, np.finfo(float).tiny)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Compute a ``SKETCH_SCHEMA`` struct for each text.

        Two texts share a fingerprint if and only if their shingle sets are equal.
        """
        shingle_sets = hash_shingles(texts, self.width)
        sample_ids = np.arange(self.samples, dtype=np.uint64) << 32
        samples = arrays.mix64(self._min_hashes(shingle_sets) | sample_ids)
        banded = samples[:, : self.bands * self.band_samples].reshape(
            len(shingle_sets), self.bands, -1
        )
        bit_idx = (samples % self.bits).astype(np.int64) + np.arange(len(shingle_sets))[
            :, None
        ] * self.bits
        is_odd = (
            np.bincount(bit_idx.ravel(), minlength=len(shingle_sets) * self.bits) & 1
        )
        parities = np.packbits(is_odd).view(np.int64).reshape(len(shingle_sets), -1)
        return arrays.to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            bands=arrays.matrix_to_list_array(banded.sum(axis=2).view(np.int64)),
            parities=arrays.matrix_to_list_array(parities),
        )

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per set.

        Shingle hashes are already well mixed, so odd multipliers suffice as permutations.
        """
        offsets = arrays.lengths_to_offsets(
            [len(shingles) for shingles in shingle_sets]
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = offsets[non_empty]
        multipliers = arrays.mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint64)
        permuted = np.empty_like(values)
        for sample, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            signatures[non_empty, sample] = np.minimum.reduceat(permuted, starts)
        return signatures


def _hamming_distance_pmf(similarity: float, n_samples: int, bits: int) -> np.ndarray:
    """Return the probability of each Hamming distance. Each differing sample flips two bits."""
    set_bit_fraction = np.arange(bits + 1) / bits

    def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
            pmf * set_bit_fraction, -1
        )

    pmf = (set_bit_fraction == 0).astype(float)
    for _ in range(n_samples):
        pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
            flip_random_bit(pmf)
        )
    return pmf

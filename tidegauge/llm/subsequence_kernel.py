"""A gap-weighted subsequence kernel, and a support vector machine on its Nyström features.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (JMLR 2002): strings are
similar if they share four-byte subsequences, discounted by the gaps within them. An inserted
character or space therefore weakens a match without breaking it. Following Williams and Seeger
(NIPS 2000), strings are compared only with a small set of landmarks.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from tidegauge.llm import arrays
from tidegauge.llm.texts import Texts

_SUBSEQUENCE_LENGTH = 4
_BATCH_BYTES = 1 << 17
_MAX_NEWTON_STEPS = 50
_MIN_STEP_SIZE = 1e-6

# Fixed-point unit for summing weights, so a window's sum does not depend on the data before it.
_UNIT = 2.0**-30


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that allows up to ``max_gap`` skipped bytes, each discounted by ``decay``."""

    decay: float
    max_gap: int

    @property
    def reach(self) -> int:
        """The maximum span of a subsequence, in bytes."""
        return _SUBSEQUENCE_LENGTH + self.max_gap

    def subsequences(self, data: np.ndarray, gap: int) -> np.ndarray:
        """Return the subsequences at each offset that skip ``gap`` bytes, a row per gap pattern."""
        padded = np.pad(data, (0, self.reach)).astype(np.uint32)
        last = _SUBSEQUENCE_LENGTH + gap - 1
        rows = []
        for inner_offsets in combinations(range(1, last), _SUBSEQUENCE_LENGTH - 2):
            rows.append(padded[: len(data)])
            for offset in (*inner_offsets, last):
                rows[-1] = rows[-1] << 8 | padded[offset : offset + len(data)]
        return np.stack(rows)

    def occurrences(self, strings: Texts) -> tuple[np.ndarray, ...]:
        """Return the string index, packed bytes and discount of every subsequence occurrence."""
        string_indices = arrays.offsets_to_parent_indices(strings.offsets)
        chunks = []
        remaining_bytes = strings.offsets[string_indices + 1] - np.arange(
            len(string_indices)
        )
        for gap in range(self.max_gap + 1):
            fits = remaining_bytes >= _SUBSEQUENCE_LENGTH + gap
            for row in self.subsequences(strings.data, gap):
                chunks.append(
                    (
                        string_indices[fits],
                        row[fits],
                        np.full(fits.sum(), self.decay**gap),
                    )
                )
        return tuple(map(np.concatenate, zip(*chunks, strict=True)))


@dataclass(frozen=True)
class Landmarks:
    """Landmark strings with an inverted index of their subsequences.

    ``offsets`` groups ``owners`` (landmark indices) and ``discounts`` by subsequence.
    """

    kernel: SubsequenceKernel
    strings: Texts
    subsequences: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    discounts: np.ndarray

    @classmethod
    def of(cls, strings: Texts, kernel: SubsequenceKernel) -> Self:
        """Index the subsequences of the strings."""
        string_indices, subsequences, discounts = kernel.occurrences(strings)
        order = np.argsort(subsequences, kind="stable")
        offsets = arrays.run_offsets(subsequences[order])
        distinct = subsequences[order][offsets[:-1]]
        return cls(
            kernel, strings, distinct, offsets, string_indices[order], discounts[order]
        )

    def similarities(self, strings: Texts) -> np.ndarray:
        """Compute the kernel matrix between a small batch of strings and the landmarks."""
        string_indices, codes, discounts = self.kernel.occurrences(strings)
        codes = arrays.lookup_indices(self.subsequences, codes)
        matches = np.flatnonzero(codes >= 0)
        match_indices, postings = arrays.gather_list_indices(
            self.offsets, codes[matches]
        )
        num_landmarks = len(self.strings)
        cells = (string_indices[matches] * num_landmarks)[match_indices] + self.owners[
            postings
        ]
        products = discounts[matches][match_indices] * self.discounts[postings]
        return np.bincount(cells, products, len(strings) * num_landmarks).reshape(
            len(strings), num_landmarks
        )

    def window_expansions(
        self, strings: Texts, coefficients: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute the weighted sum of similarities for the ``width``-byte window at each offset.

        Each result is a sum over the window's subsequences, so prefix sums cover all windows.
        """
        contributions = coefficients[self.owners] * self.discounts
        weights = (
            np.append(np.add.reduceat(contributions, self.offsets[:-1]), 0) / _UNIT
        )
        sums = np.empty(len(strings.data), np.float32)
        for batch_start in range(0, len(sums), _BATCH_BYTES):
            data = strings.data[batch_start : batch_start + _BATCH_BYTES + width]
            bounds = np.clip(strings.offsets - batch_start, 0, len(data))
            starts = np.arange(len(data))
            ends = np.repeat(bounds[1:], np.diff(bounds))
            ends, total = np.minimum(starts + width, ends), 0
            for gap in range(self.kernel.max_gap + 1):
                codes = self.kernel.subsequences(data, gap)
                indices = arrays.lookup_indices(
                    self.subsequences, codes.ravel()
                ).reshape(codes.shape)
                discounted = np.rint(weights * self.kernel.decay**gap).astype(np.int64)
                prefix_sums = arrays.lengths_to_offsets(
                    discounted.take(indices).sum(axis=0)
                )
                total += (
                    prefix_sums[
                        np.maximum(ends - _SUBSEQUENCE_LENGTH - gap + 1, starts)
                    ]
                    - prefix_sums[:-1]
                )
            sums[batch_start : batch_start + _BATCH_BYTES] = (
                total[:_BATCH_BYTES] * _UNIT
            )
        return sums

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps similarities to Nyström features."""
        eigvals, eigvecs = np.linalg.eigh(self.similarities(self.strings))
        return eigvecs[:, eigvals > 1e-5] / np.sqrt(eigvals[eigvals > 1e-5])


def fit_svm(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on labels of -1 or +1 and return its weights and bias.

    Minimises half the squared norm plus ``cost`` times the total squared hinge loss, using the
    finite Newton method of Keerthi and DeCoste (JMLR 2005) with step halving. ``start`` is an
    optional warm start: the previous weights followed by their bias.
    """
    signed = np.column_stack([features, np.ones(len(labels), features.dtype)])
    signed *= labels[:, None]

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed @ weights.astype(signed.dtype), 0).astype(
            np.float64
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * (hinge_losses(weights) ** 2).sum()

    weights = np.zeros(signed.shape[1]) if start is None else start.copy()
    for _ in range(_MAX_NEWTON_STEPS):
        support_vectors = signed[hinge_losses(weights) > 0]
        current_loss = objective(weights)
        hessian = (
            np.eye(len(weights)) / (2 * cost) + support_vectors.T @ support_vectors
        )
        step = (
            np.linalg.solve(hessian, support_vectors.sum(axis=0, dtype=np.float64))
            - weights
        )
        while (
            np.abs(step).max() > _MIN_STEP_SIZE
            and objective(weights + step) >= current_loss
        ):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
        weights += step
    return weights[:-1], float(weights[-1])

"""Max-sketches that give upper bounds on a document's term impacts using a few bytes per term.

Each term is hashed to two cells, and each cell stores the maximum impact hashed to it, rounded up
to a one-byte level. The minimum of a term's two cells is therefore never below its impact, and is
usually 0 for an absent term. See Bruch, Nardini, Ingber and Liberty, "An Approximate Algorithm
for Maximum Inner Product Search over Streaming Sparse Vectors" (TOIS 2023).
"""

import numpy as np
import xxhash

from tidegauge.llm import arrays
from tidegauge.llm.texts import Texts

MAX_IMPACT = 1_000_000

_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)

# The sketch width is the power of two that gives 4 to 8 cells per term, with a minimum of 256.
_CELLS_PER_TERM, _MIN_WIDTH_BITS = 4, 8

_LOOKUP_BATCH_SIZE = 1 << 19


def term_hashes(terms: Texts) -> np.ndarray:
    """Return two independent hashes per term, as an array of shape ``(2, len(terms))``."""
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_arrow().to_pylist()), np.uint64
    )
    return np.stack([digests >> 32, digests & 0xFFFFFFFF]).astype(np.int64)


def build_sketches(
    hashes: np.ndarray, impacts: np.ndarray, offsets: np.ndarray
) -> Texts:
    """Build one sketch per document. ``offsets`` groups ``hashes`` and ``impacts`` by document."""
    counts = np.diff(offsets)
    width_bits = np.maximum(np.frexp(counts * _CELLS_PER_TERM)[1], _MIN_WIDTH_BITS)
    widths = np.int64(1) << width_bits
    starts = arrays.lengths_to_offsets(widths)
    cells = np.zeros(starts[-1], np.uint8)
    levels = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
    for cell_indices in np.repeat(starts[:-1], counts) + (
        hashes & np.repeat(widths - 1, counts)
    ):
        np.maximum.at(cells, cell_indices, levels)
    return Texts(cells, starts)


def upper_bounds(
    sketches: Texts, hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the weighted sum of impacts for each query-document pair.

    ``offsets`` groups the term ``hashes`` and ``weights`` by query. Sketches of the same width are
    stacked so that each term lookup is vectorized across them.
    """
    bounds = np.zeros((len(offsets) - 1, len(sketches)), np.int64)
    queries = arrays.offsets_to_parent_indices(offsets)
    widths = sketches.lengths
    for width in arrays.distinct(widths).tolist():
        doc_indices = np.flatnonzero(widths == width)
        stacked = Texts.of(sketches.to_arrow().take(doc_indices)).data.reshape(
            -1, width
        )
        by_cell = stacked.T.copy()
        batch_size = _LOOKUP_BATCH_SIZE // len(doc_indices) + 1
        for start in range(0, len(weights), batch_size):
            terms = slice(start, start + batch_size)
            levels = np.minimum(*by_cell[hashes[:, terms] & (width - 1)]).T.copy()
            query_starts = arrays.run_starts(queries[terms])
            sums = np.add.reduceat(levels * weights[terms], query_starts, axis=1)
            bounds[np.ix_(queries[terms][query_starts], doc_indices)] += sums.T
    return bounds * _QUANTIZATION_STEP

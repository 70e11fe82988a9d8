"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidegauge.llm import arrays
from tidegauge.llm.texts import SPACE, Texts

# Returns the starting byte offset of every piece in a batch, including each text's first piece.
Splitter = Callable[[Texts], np.ndarray]

# Pre-tokenization pattern of the 50,000-token vocabularies: English contractions, then runs of
# letters, numerals or other symbols, each with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_MARK, _LETTER, _NUMERAL, _BLANK, _END = range(5)

# The four information separators, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def piece_starts(texts: Texts) -> np.ndarray:
    """Return the starting byte offset of each ``SPLIT_PATTERN`` match in a batch of valid UTF-8.

    Whether a match starts at a character depends only on a few neighbouring characters, so the
    search is vectorized over the whole batch.
    """
    terminated = texts.framed(b"", b"\0")
    code_points = np.frombuffer(
        terminated.data.tobytes().decode().encode("utf-32-le"), "<i4"
    )
    character_starts = terminated.character_starts()
    ends = np.searchsorted(character_starts, terminated.offsets[1:] - 1)
    categories = _classify_code_points(code_points)
    categories[ends] = _END

    is_start = categories != np.roll(categories, 1)
    last_whitespace = np.flatnonzero(
        (categories[:-1] == _BLANK) & (categories[1:] < _BLANK)
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != SPACE,
    )
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, character in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(character)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    is_start[ends] = False
    starts = np.flatnonzero(is_start)
    return character_starts[starts] - np.searchsorted(ends, starts)


def pattern_splitter(pattern: str) -> Splitter:
    """Build a splitter from another vocabulary's regex. It is slower than ``piece_starts``.

    The splitter raises ``ValueError`` if the pattern leaves part of a text unmatched, since
    decoding could not recover that text.
    """
    compiled = regex.compile(pattern)

    def split(texts: Texts) -> np.ndarray:
        strings = texts.to_arrow().view(pa.large_string()).to_pylist()
        sizes = (
            len(match[0].encode())
            for text in strings
            for match in compiled.finditer(text)
        )
        offsets = arrays.lengths_to_offsets(np.fromiter(filter(None, sizes), np.int64))
        if offsets[-1] != len(texts.data):
            raise ValueError("the split pattern must match every character")
        return offsets[:-1]

    return split


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, unique_code_points.tolist()), pa.string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMERAL: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    lookup = np.full(code_points.max(initial=0) + 1, _MARK, np.uint8)
    for category, predicate in predicates.items():
        lookup[unique_code_points[np.asarray(predicate(characters))]] = category
    lookup[_SEPARATORS] = _MARK
    return lookup[code_points]

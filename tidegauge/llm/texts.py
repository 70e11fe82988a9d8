"""Byte-level text batches, word tokenization, and Arrow UDFs that operate on text batches."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.llm.arrays import lengths_to_offsets, iter_chunk_ranges

SPACE = ord(" ")


def make_word_table(separators: bytes) -> bytes:
    """Build a ``Texts.words`` translation table: lowercase A-Z and map separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


_ASCII = bytes(range(128))

# Tokenization tables. All of them treat non-ASCII characters as word characters.
NON_BLANK_RUNS = make_word_table(string.whitespace.encode())
LETTER_RUNS = make_word_table(_ASCII.translate(None, string.ascii_letters.encode()))
ALPHANUMERIC_RUNS = make_word_table(
    _ASCII.translate(None, (string.ascii_letters + string.digits).encode())
)
CASED_NON_BLANK_RUNS = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as one contiguous buffer plus offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The size of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the strings as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def part(self, start: int, end: int) -> Self:
        """Return the slice of strings in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Extract short, possibly overlapping byte ranges as separate strings."""
        max_length = int(lengths.max(initial=1))
        windows = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)[
            starts
        ]
        in_range = np.arange(max_length, dtype=np.int32) < lengths[:, None].astype(
            np.int32
        )
        return Texts(windows[in_range], lengths_to_offsets(lengths))

    def encoded(self) -> tuple[np.ndarray, Self]:
        """Dictionary-encode the strings into codes and distinct values in first-seen order."""
        dict_array = self.to_arrow().dictionary_encode()
        return dict_array.indices.to_numpy(), Texts.of(dict_array.dictionary)

    def framed(self, prefix: bytes, suffix: bytes) -> Self:
        """Add a prefix and a suffix to each string."""
        prefix, suffix, separator = (
            pa.scalar(x, pa.large_binary()) for x in (prefix, suffix, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of each UTF-8 character."""
        return np.flatnonzero(self.data & 0xC0 != 0x80)

    def words(self, word_table: bytes) -> "Words":
        """Tokenize each string using a translation table (see ``make_word_table``)."""
        source = self.framed(b"", b" ")
        normalized = np.frombuffer(
            source.data.tobytes().translate(word_table), np.uint8
        )
        in_word = normalized != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        tokens = Texts(normalized[in_word], lengths_to_offsets(ends - starts))
        return Words(tokens, np.searchsorted(starts, source.offsets), source, starts)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: ``spellings`` holds the words and ``offsets`` groups them by text.

    ``starts`` holds the byte offset of each word in ``source``.
    """

    spellings: Texts
    offsets: np.ndarray
    source: Texts
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def characters(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to half-open character ranges in their original texts."""
        if not len(start_indices):
            return start_indices, end_indices
        text_starts = self.source.offsets[self.text_of(start_indices)]
        byte_ends = (
            self.starts[end_indices - 1] + self.spellings.lengths[end_indices - 1]
        )
        base_offsets, char_starts, char_ends = np.searchsorted(
            self.source.character_starts(),
            [text_starts, self.starts[start_indices], byte_ends],
        )
        return char_starts - base_offsets, char_ends - base_offsets


def make_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, batch_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``batch_bytes`` at a time."""

    def process_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = Texts.of(column)
            for start, end in iter_chunk_ranges(texts.offsets, batch_bytes):
                yield func(texts.part(start, end))

    # The UDF is deterministic, but marking it otherwise stops Catalyst duplicating it in filters.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


def to_lowercase(texts: Texts) -> pa.LargeStringArray:
    """Apply Unicode lowercasing. The input must be valid UTF-8."""
    return pc.utf8_lower(texts.to_arrow().view(pa.large_string()))

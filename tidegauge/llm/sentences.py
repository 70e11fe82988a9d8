"""Sentence splitting and word normalisation that reverses common obfuscations."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np

from tidegauge.llm import arrays
from tidegauge.llm.texts import SPACE, Texts, to_lowercase

_LETTER, _BLANK, _LINE_BREAK, _PUNCTUATION, _STOP = range(5)

_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(b".!?")] = _STOP
_BYTE_CLASSES[ord("\n")] = _LINE_BREAK


@dataclass(frozen=True)
class Sentences:
    """Normalised sentences of a batch of texts.

    ``spellings`` holds the sentences, with a single space on either side of every word.
    ``offsets`` groups them by text.
    """

    spellings: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Split valid UTF-8 at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace.

        Words are lowercased and delimited by ASCII whitespace and punctuation. Consecutive single
        letters are merged, so ``W.o.r.d`` and ``w o r d`` both become ``word``.
        """
        padded = Texts.of(to_lowercase(texts)).framed(b"\n", b"\n")
        classes = np.frombuffer(
            padded.data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        in_word = classes == _LETTER
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        is_break = (classes == _LINE_BREAK) | (
            (classes == _BLANK) & np.roll(classes == _STOP, 1)
        )
        sentence_bounds = arrays.distinct(
            np.searchsorted(starts, np.flatnonzero(is_break))
        )

        is_single_letter = ends - starts == 1
        needs_space = ~(is_single_letter & np.roll(is_single_letter, -1))
        needs_space[sentence_bounds[1:] - 1] = True
        normalised = np.where(in_word, padded.data, SPACE)
        in_word[ends[needs_space]] = True
        sentences = Texts(
            normalised[in_word],
            arrays.lengths_to_offsets(ends - starts + needs_space)[sentence_bounds],
        )
        text_offsets = np.searchsorted(starts[sentence_bounds[:-1]], padded.offsets)
        return cls(sentences.framed(b" ", b""), text_offsets)

    def peaks(self, byte_values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``byte_values`` within each sentence."""
        return np.maximum.reduceat(byte_values, self.spellings.offsets[:-1])

    def peak_windows(self, byte_values: np.ndarray, width: int) -> Texts:
        """Extract up to ``width`` bytes per sentence, starting at its first highest-valued byte."""
        is_peak = byte_values == np.repeat(
            self.peaks(byte_values), self.spellings.lengths
        )
        peak_positions = np.flatnonzero(is_peak)
        offsets = self.spellings.offsets
        starts = peak_positions[np.searchsorted(peak_positions, offsets[:-1])]
        return self.spellings.excerpts(starts, np.minimum(offsets[1:] - starts, width))

    def highest(self, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return text and sentence indices of each text's top ``k`` sentences, highest first."""
        text_indices = arrays.offsets_to_parent_indices(self.offsets)
        in_top_k = np.arange(len(text_indices)) - self.offsets[text_indices] < k
        return text_indices[in_top_k], np.lexsort((-values, text_indices))[in_top_k]

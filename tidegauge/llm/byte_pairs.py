"""Byte-level BPE encoding and decoding, using the merge ranks from a ``.tiktoken`` file.

Each task pre-tokenizes a batch of texts into pieces and encodes each distinct piece once, using the
vectorized merges in ``pair_merges``. Only the vocabulary is sent to the executors, and nothing is
shuffled.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.pair_merges import MergeTable
from tidegauge.llm.pieces import Splitter, piece_starts
from tidegauge.llm.texts import Texts, make_text_udf

_BATCH_BYTES = 2 << 20
_BATCH_TOKENS = 1 << 19

# Chunk size for long pieces. It is prime so that splits hit every offset of a repeating pattern.
_PART_BYTES = 61


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, the merge table, and the pre-tokenizer."""

    tokens: pa.BinaryArray
    pairs: MergeTable
    split: Splitter

    @classmethod
    def read(cls, path: str | Path, split: Splitter = piece_starts) -> Self:
        """Load a local file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], split: Splitter = piece_starts) -> Self:
        """Build a vocabulary from token ranks. Ranks must be unique and every byte a token."""
        by_rank = {rank: token for token, rank in ranks.items()}
        if len(by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "a vocabulary needs distinct ranks and a token for every byte"
            )
        tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        return cls(tokens, MergeTable.of(ranks), split)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode a batch of valid UTF-8 texts into lists of token ids."""
        starts = self.split(texts)
        codes, unique_pieces = Texts(
            texts.data, np.append(starts, len(texts.data))
        ).encoded()
        ids = self._encode_pieces(unique_pieces).take(codes)
        piece_offsets = np.searchsorted(starts, texts.offsets)
        return arrays.to_list_array(np.asarray(ids.offsets)[piece_offsets], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or contains an invalid id."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        token_bytes = arrays.to_list_array(
            _list_offsets(ids), self.tokens.take(masked_ids)
        )
        return pc.if_else(
            ids.is_valid(), pc.binary_join(token_bytes, pa.scalar(b"")), None
        )

    def _encode_pieces(self, pieces: Texts) -> pa.ListArray:
        is_long = pieces.lengths > _PART_BYTES
        short, long = (
            Texts.of(pieces.to_arrow().filter(mask)) for mask in (~is_long, is_long)
        )
        merged = [self.pairs.merge(short), self._merge_in_parts(long)]
        id_lists = pa.concat_arrays(
            [arrays.to_list_array(offsets, ids) for ids, offsets in merged]
        )
        id_lists = id_lists.take(np.argsort(np.argsort(is_long, kind="stable")))
        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        exact_ids = pc.index_in(
            pieces.to_arrow(), value_set=self.tokens.cast(pa.large_binary())
        )
        single_id_lists = arrays.to_list_array(np.arange(len(pieces) + 1), exact_ids)
        return pc.if_else(exact_ids.is_valid(), single_id_lists, id_lists)

    def _merge_in_parts(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Merge long pieces in short chunks, producing the same result as merging them whole.

        A split is safe if its two adjacent tokens are unchanged when re-encoded on their own.
        Unsafe splits are dropped. After two retries, every second safe split is dropped as well.
        """
        _, starts, _ = arrays.split_ranges(
            pieces.offsets[:-1], pieces.lengths, _PART_BYTES
        )
        splits = np.setdiff1d(starts, pieces.offsets)
        retries = 0
        while True:
            bounds = np.sort(np.concatenate([pieces.offsets, splits]))
            ids, offsets = self.pairs.merge(Texts(pieces.data, bounds))
            split_offsets = offsets[np.searchsorted(bounds, splits)]
            boundary_pairs = np.column_stack(
                [ids[split_offsets - 1], ids[split_offsets]]
            )
            pair_ids, pair_offsets = self.pairs.merge(
                Texts.of(self.decode(arrays.matrix_to_list_array(boundary_pairs)))
            )
            is_safe = (np.diff(pair_offsets) == 2) & (
                pair_ids[pair_offsets[:-1]] == boundary_pairs[:, 0]
            )
            if is_safe.all():
                return ids, offsets[np.searchsorted(bounds, pieces.offsets)]
            splits = splits[is_safe] if retries < 2 else splits[is_safe][1::2]
            retries = retries + 1


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's output without special tokens.

    Pieces are encoded independently, and rank ties merge the leftmost pair first. Null or empty
    texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Texts and pieces are never
    truncated, and duplicate rows are preserved. An existing ``token_ids`` column is overwritten;
    other columns pass through. Empty input produces empty output.
    """
    encode_udf = make_text_udf(vocabulary.encode, "array<int>", _BATCH_BYTES)
    return documents.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(named(text).cast("string")))
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; cast it to string to get the text.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown id,
    decodes to null. Lists are never truncated, and duplicate rows are preserved. An existing
    ``decoded`` column is overwritten; other columns pass through. Empty input produces empty
    output.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in arrays.iter_chunk_ranges(
                _list_offsets(batch), _BATCH_TOKENS
            ):
                yield vocabulary.decode(batch.slice(start, end - start))

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(named(ids)))


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return arrays.lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )

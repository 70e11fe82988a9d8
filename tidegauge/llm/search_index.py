"""Forward index for ranked search: per-document BM25 impacts and sketches, plus term weights.

The index has one row per document and no posting lists, so common terms do not create hot keys.
Building it shuffles only term counts, which are pre-aggregated within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays, max_sketch
from tidegauge.llm.texts import ALPHANUMERIC_RUNS, Texts, Words, make_text_udf
from tidegauge.scratch import new_scratch_path

# A document's distinct terms are joined by spaces, and their impacts packed as 32-bit integers.
_ENTRY_SCHEMA = "sketch binary, terms binary, impacts binary"
_IMPACT_DTYPE = np.dtype("<i4")

_COUNT_BATCH_BYTES = 4 << 20


class SearchIndex(NamedTuple):
    """Index tables: ``entries`` has one row per document, and ``weights`` one row per ``term``."""

    entries: DataFrame
    weights: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Self:
        """Load an index from a directory written by ``build_search_index``."""
        entries = spark.read.schema(f"doc_id long, {_ENTRY_SCHEMA}").parquet(
            f"{location}/entries"
        )
        weights = spark.read.schema("term binary, weight long").parquet(
            f"{location}/weights"
        )
        return cls(entries, weights)


def build_search_index(
    documents: DataFrame,
    location: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    k1_tenths: int = 8,
    b_percent: int = 75,
) -> SearchIndex:
    """Index all documents into a new directory, by default under the shared scratch directory.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. BM25 uses
    integer arithmetic so that scores do not depend on summation order. Let N be the number of
    documents with at least one term, L the total term count and n a document's term count. A term
    with document frequency ``df`` has the weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With
    term frequency ``tf``, its impact is ``10**9 * tf // (1000 * tf + k1_tenths * m)``, where
    ``m = 100 - b_percent + b_percent * n * N // L``.

    Null or empty texts have no terms and never match. Rows whose integer ``key`` is null count
    towards the statistics but never match either. Duplicate rows are counted separately, texts are
    never truncated, and other columns are ignored. Empty input produces an index with no matches.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 cannot be negative, and b lies from 0 to 100 percent")
    spark = documents.sparkSession
    location = location or new_scratch_path(spark, "search-index")
    content = named(text).cast("string")

    count_terms = make_text_udf(
        lambda texts: pa.array(extract_terms(texts).counts), "long"
    )
    doc_lengths = documents.select(count_terms(content).alias("size"))
    num_docs, total_terms = doc_lengths.agg(
        F.count_if(F.col("size") > 0), F.sum("size")
    ).first()

    build_entry = make_text_udf(
        _BM25Scorer(num_docs, total_terms or 1, k1_tenths, b_percent).entries,
        _ENTRY_SCHEMA,
    )
    entries = documents.select(
        named(key).cast("long").alias("doc_id"), build_entry(content).alias("own")
    )
    entries.select("doc_id", "own.*").write.parquet(
        f"{location}/entries", compression="zstd"
    )

    doc_terms = spark.read.schema("terms binary").parquet(f"{location}/entries")
    counts_by_term = doc_terms.mapInArrow(
        _count_document_frequencies, "term binary, holders long"
    ).groupBy("term")
    idf = F.floor(1000 * F.ln((2.0 * num_docs + 2) / (2 * F.sum("holders") + 1)))
    counts_by_term.agg(idf.alias("weight")).write.parquet(f"{location}/weights")
    return SearchIndex.read(spark, location)


def extract_terms(texts: Texts) -> Words:
    """Split documents or queries into search terms."""
    return texts.words(ALPHANUMERIC_RUNS)


def decode_impacts(entries: pa.RecordBatch) -> np.ndarray:
    """Decode the entries' impacts into a flat array aligned with their concatenated ``terms``."""
    return Texts.of(entries["impacts"]).data.view(_IMPACT_DTYPE)


@dataclass(frozen=True)
class _BM25Scorer:
    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def entries(self, texts: Texts) -> pa.StructArray:
        words = extract_terms(texts)
        codes, vocabulary = words.spellings.encoded()
        occurrences = np.sort(
            arrays.offsets_to_parent_indices(words.offsets) << 32 | codes
        )
        run_offsets = arrays.run_offsets(occurrences)
        doc_indices, term_ids = np.divmod(occurrences[run_offsets[:-1]], 1 << 32)
        offsets = arrays.parent_indices_to_offsets(doc_indices, len(texts))
        tf = np.diff(run_offsets)

        # Use Python integers because the product overflows 64 bits on a large corpus.
        relative_lengths = (
            words.counts.astype(object)
            * (self.b_percent * self.documents)
            // self.terms
        )
        length_norms = self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )
        impacts = (
            1000 * max_sketch.MAX_IMPACT * tf // (1000 * tf + length_norms[doc_indices])
        )

        sketches = max_sketch.build_sketches(
            max_sketch.term_hashes(vocabulary)[:, term_ids], impacts, offsets
        )
        doc_terms = arrays.to_list_array(
            offsets, vocabulary.to_arrow().take(term_ids).cast(pa.binary())
        )
        packed = Texts(
            impacts.astype(_IMPACT_DTYPE).view(np.uint8),
            offsets * _IMPACT_DTYPE.itemsize,
        )
        return arrays.to_struct_array(
            sketch=sketches.to_arrow().cast(pa.binary()),
            terms=pc.binary_join(doc_terms, pa.scalar(b" ")),
            impacts=packed.to_arrow().cast(pa.binary()),
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_terms = Texts.of(batch["terms"])
        for start, end in arrays.iter_chunk_ranges(
            doc_terms.offsets, _COUNT_BATCH_BYTES
        ):
            codes, vocabulary = extract_terms(
                doc_terms.part(start, end)
            ).spellings.encoded()
            terms = vocabulary.to_arrow().cast(pa.binary())
            yield pa.record_batch({"term": terms, "holders": np.bincount(codes)})

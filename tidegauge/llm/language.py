"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). Features are counted in Spark; scoring requires no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.frames import sample_per_label, with_derived_columns
from tidegauge.llm.texts import LETTER_RUNS, Texts, Words, to_lowercase, make_text_udf
from tidegauge.scratch import ScratchWorkspace

UNDETERMINED = "und"

_WHOLE_WORD = 0
_BATCH_BYTES = 2 << 20

# A feature missing from a language is treated as this many times rarer than the rarest feature.
_MISSING_FEATURE_PENALTY = 10


@dataclass(frozen=True)
class FeatureTable:
    """Sparse per-language scores for whole words, or for n-grams of one length.

    ``offsets`` groups ``languages`` and ``gains`` by feature. A gain is a log frequency relative
    to that of a missing feature, so missing features need no entry.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, feature_counts: pa.Table, languages: pa.Array) -> Self:
        """Build a feature table from rows of ``feature``, ``label`` and ``count``."""
        feature_counts = feature_counts.sort_by(
            [("feature", "ascending"), ("label", "ascending")]
        )
        codes, features = Texts.of(feature_counts["feature"]).encoded()
        language_ids = arrays.lookup_indices(
            languages, feature_counts["label"].combine_chunks()
        )
        counts = feature_counts["count"].to_numpy()
        freqs = counts / np.bincount(language_ids, counts)[language_ids]
        gains = np.log(freqs * _MISSING_FEATURE_PENALTY / freqs.min(initial=1)).astype(
            np.float32
        )
        return cls(
            features.to_arrow(),
            arrays.run_offsets(codes).astype(np.int32),
            language_ids,
            gains,
        )

    def add_mean_gains(
        self, scores: np.ndarray, rows: np.ndarray, features: Texts
    ) -> np.ndarray:
        """Add the mean gains of each row's known features to ``scores`` in place.

        Returns a mask of the rows that have at least one known feature.
        """
        codes, batch_features = features.encoded()
        # Build the hash table on the batch, since hashing the smaller side is cheaper.
        batch_indices = arrays.lookup_indices(batch_features.to_arrow(), self.features)
        feature_ids = np.full(len(batch_features), -1)
        feature_ids[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        feature_ids = feature_ids[codes]
        rows = rows[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        counts = np.bincount(rows, minlength=len(scores))
        parents, entries = arrays.gather_list_indices(self.offsets, feature_ids)
        flat_indices = rows[parents] * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self.gains[entries] / counts[rows[parents]],
        )
        return counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Picklable HeLI model. ``tables[0]`` holds whole words and ``tables[n]`` holds n-grams."""

    languages: pa.Array
    tables: list[FeatureTable]

    def predict(self, texts: Texts) -> pa.StructArray:
        """Return each text's top language by mean word score, with its softmax probability."""
        words = _tokenize(texts)
        predicted = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        nonempty = np.flatnonzero(words.counts)
        if len(self.languages) and len(nonempty):
            codes, vocabulary = words.spellings.encoded()
            scores = self._word_scores(vocabulary)
            sums = [
                np.add.reduceat(column[codes], words.offsets[nonempty])
                for column in scores.T
            ]
            means = np.stack(sums) / words.counts[nonempty]
            predicted[nonempty] = means.argmax(axis=0)
            confidence[nonempty] = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        names = pa.array([*self.languages.to_pylist(), UNDETERMINED])
        return arrays.to_struct_array(language=names.take(predicted), score=confidence)

    def _word_scores(self, vocabulary: Texts) -> np.ndarray:
        scores = np.zeros((len(vocabulary), len(self.languages)))
        unscored = np.arange(len(vocabulary))
        unscored = unscored[
            ~self.tables[_WHOLE_WORD].add_mean_gains(scores, unscored, vocabulary)
        ]
        for length in range(len(self.tables) - 1, 0, -1):
            word_indices, ngrams = _extract_ngrams(
                Texts.of(vocabulary.to_arrow().take(unscored)), length
            )
            is_scored = self.tables[length].add_mean_gains(
                scores, unscored[word_indices], ngrams
            )
            unscored = unscored[~is_scored[unscored]]
        return scores


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_ngram: int = 4,
    texts_per_language: int = 5000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``texts_per_language`` texts per language.

    The sample size is the only limit on model size: every sampled word and n-gram is kept. Rows
    with a null text or label are ignored, and texts are deduplicated. If there are no usable rows,
    the model has no languages.
    """
    examples = labelled.select(
        named(label).cast("string").alias("label"),
        F.make_valid_utf8(named(text)).alias("text"),
    )
    with ScratchWorkspace(labelled.sparkSession, "language-model") as workspace:
        sample = sample_per_label(examples, "text", texts_per_language, workspace)
        word = F.explode(
            make_text_udf(_tokenize_to_lists, "array<string>")(F.col("text"))
        )
        words = sample.select("label", word.alias("feature"))
        words = workspace.store(words.groupBy("label", "feature").count())
        counts = _with_ngram_counts(words, max_ngram).toArrow()
    languages = counts["label"].combine_chunks().unique().sort()
    by_length = [
        counts.filter(pc.field("length") == length) for length in range(max_ngram + 1)
    ]
    return LanguageModel(
        languages, [FeatureTable.of(rows, languages) for rows in by_length]
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each text's predicted ``language`` and a ``language_score`` between 0 and 1.

    Words are lowercased runs of letters and combining marks. A word known to any language is
    scored by its log frequency in each language. An out-of-vocabulary word backs off to the mean
    score of its longest known n-grams. ``language_score`` is the top language's softmax
    probability over the mean word scores. Ties are broken by ascending language name.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Texts are never truncated, and duplicate rows are preserved. Other columns pass
    through unless their names collide with an output column. Empty input produces empty
    output.
    """
    predict_udf = make_text_udf(
        model.predict, "language string, score double", _BATCH_BYTES
    )
    return with_derived_columns(
        documents,
        predict_udf(F.make_valid_utf8(named(text))),
        lambda result: {
            "language": result["language"],
            "language_score": result["score"],
        },
    )


def _tokenize(texts: Texts) -> Words:
    """Split texts into lowercased runs of letters and marks. Texts without letters yield none."""
    lowercased = to_lowercase(texts)
    cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM]+", " ")
    texts_with_letters = pc.if_else(
        pc.match_substring_regex(lowercased, r"\pL"), cleaned, None
    )
    return Texts.of(texts_with_letters).words(LETTER_RUNS)


def _tokenize_to_lists(texts: Texts) -> pa.ListArray:
    words = _tokenize(texts)
    return arrays.to_list_array(
        words.offsets, words.spellings.to_arrow().cast(pa.string())
    )


def _extract_ngrams(words: Texts, length: int) -> tuple[np.ndarray, Texts]:
    """Return the source word indices and character n-grams of the space-padded words."""
    padded = words.framed(b" ", b" ")
    char_offsets = np.append(padded.character_starts(), len(padded.data))
    word_offsets = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = arrays.concat_ranges(word_offsets[:-1], counts)
    ngrams = padded.excerpts(
        char_offsets[starts], char_offsets[starts + length] - char_offsets[starts]
    )
    return np.repeat(np.arange(len(words)), counts), ngrams


def _with_ngram_counts(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Union word counts with derived n-gram counts. The n-grams match ``_extract_ngrams``."""
    padded = word_counts.withColumn(
        "padded", F.concat(F.lit(" "), "feature", F.lit(" "))
    )
    max_length = F.least(F.length("padded"), F.lit(max_ngram))
    last_start = F.length("padded") - F.col("length") + 1
    ngram_counts = (
        padded.withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(
            "label", "length", F.substr("padded", "start", "length").alias("feature")
        )
        .agg(F.sum("count").alias("count"))
    )
    return ngram_counts.unionByName(
        word_counts.withColumn("length", F.lit(_WHOLE_WORD))
    )

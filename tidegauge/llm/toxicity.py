"""Toxicity scoring with a string-kernel support vector machine (SVM) over sentences.

The SVM scores every sliding window of a sentence, across whitespace and in any script, and a
sentence takes its maximum window score. A text is scored from its top two sentences and calibrated
on the labelled texts, since a long text is more likely to contain a single false positive.

Labels may apply to sentences or whole documents. Every window of a clean text is a negative; the
positive windows of a toxic text are found by alternating selection and training, as in Andrews et
al., "Support Vector Machines for Multiple-Instance Learning" (NIPS 2002). In each iteration Spark
scores all windows of the labelled texts, and the SVM is fitted on the most informative ones.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.frames import (
    sample_per_label,
    unwrap_rows,
    with_derived_columns,
    wrap_rows,
)
from tidegauge.llm.sentences import Sentences
from tidegauge.llm.subsequence_kernel import Landmarks, SubsequenceKernel, fit_svm
from tidegauge.llm.texts import Texts, make_text_udf
from tidegauge.scratch import ScratchWorkspace, materialize

# Scores the window starting at each byte of a batch of sentences. Higher means more likely toxic.
WindowScorer = Callable[[Texts], np.ndarray]

TEXTS_PER_CLASS = 2000
KERNEL = SubsequenceKernel(decay=0.8, max_gap=2)
WINDOW_BYTES = 14

_EVIDENCE_SENTENCES = 2

# Length of the byte n-grams used by the seed scorer.
_SEED_NGRAM_BYTES = 6

# A sentence of a toxic text above this margin is a positive example in the next iteration. A
# sentence of a clean text above the negated margin is a hard negative.
_CONFIDENT_MARGIN = 0.5

_HARD_NEGATIVE_BATCH_SIZE = 4096

# Sigmoid slope: a text on the margin boundary scores 0.95 or 0.05.
_STEEPNESS = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable kernel SVM with text-level calibration.

    A window's margin is ``bias`` plus its weighted similarities to the landmarks. A text's margin
    is ``text_bias`` plus ``text_weight`` times its evidence.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    text_weight: float = 0.0
    text_bias: float = -1.0

    def window_margins(self, sentences: Texts) -> np.ndarray:
        """Return the margin of the window starting at each byte."""
        weighted_sums = self.landmarks.window_expansions(
            sentences, self.coefficients, WINDOW_BYTES
        )
        return weighted_sums + np.float32(self.bias)

    def predict(self, texts: Texts) -> pa.StructArray:
        """Return each text's score, evidence and toxic sentence count.

        A sentence's evidence is the amount by which its margin exceeds -1, the clean-class margin.
        """
        sentences = Sentences.of(texts)
        sentence_margins = sentences.peaks(self.window_margins(sentences.spellings))
        text_indices, top_sentences = sentences.highest(
            sentence_margins, _EVIDENCE_SENTENCES
        )
        evidence = np.bincount(
            text_indices, np.maximum(sentence_margins[top_sentences] + 1, 0), len(texts)
        ).astype(float)
        text_margins = self.text_bias + self.text_weight * evidence
        score = (
            (1 + np.tanh(_STEEPNESS / 2 * text_margins))
            / 2
            * (np.diff(sentences.offsets) > 0)
        )
        toxic_counts = np.diff(
            arrays.lengths_to_offsets(sentence_margins >= 0)[sentences.offsets]
        )
        return arrays.to_struct_array(
            score=score, evidence=evidence, sentences=toxic_counts
        )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "toxic",
    texts_per_class: int = TEXTS_PER_CLASS,
) -> DataFrame:
    """Sample about ``texts_per_class`` documents per class and join their labels from ``labels``.

    Only the sampled keys are broadcast, so no text is shuffled. Null keys and labels are ignored.
    """
    labelled_keys = labels.select(
        named(label).cast("boolean").alias("label"), named(key).alias("key")
    )
    with ScratchWorkspace(labels.sparkSession, "toxicity-labels") as workspace:
        sampled_keys = materialize(
            sample_per_label(labelled_keys, "key", texts_per_class, workspace), "labels"
        )
    joined = wrap_rows(documents, key=named(key)).join(F.broadcast(sampled_keys), "key")
    return unwrap_rows(joined, **{label: F.col("label")})


def train_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    texts_per_class: int = TEXTS_PER_CLASS,
    num_landmarks: int = 512,
    cost: float = 0.5,
    max_iterations: int = 3,
    kernel: SubsequenceKernel = KERNEL,
) -> ToxicityModel:
    """Train a model on about ``texts_per_class`` texts per class; a label of 0 or false is clean.

    Sample size is the only limit: every sampled sentence is scored regardless of length, and at
    most one window per sentence is collected in each iteration. Toxic windows are augmented by
    inserting a character or a space. Rows with a null are ignored and texts are deduplicated.
    If either class has no sentences, the model classifies everything as clean.
    """
    examples = labelled.select(
        named(label).cast("boolean").alias("label"),
        F.make_valid_utf8(named(text)).alias("text"),
    )
    model = ToxicityModel(Landmarks.of(_to_texts([]), kernel), np.empty(0), bias=-1.0)
    with ScratchWorkspace(labelled.sparkSession, "toxicity-model") as workspace:
        sample = sample_per_label(examples, "text", texts_per_class, workspace)
        sample = workspace.store(
            sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
        )
        scorer, negatives = _build_seed_scorer(sample), []
        threshold = F.when(F.col("label"), F.col("worst") / 2)
        for _ in range(max_iterations):
            candidates, hard_negatives = _select_training_windows(
                sample, scorer, threshold
            )
            positives, negatives = sorted(candidates), sorted(
                {*negatives, *hard_negatives}
            )
            if not positives or not negatives:
                break
            landmark_texts = _choose_landmarks(
                positives, negatives, kernel.reach, num_landmarks
            )
            model = _fit_window_model(
                positives,
                _to_texts(negatives),
                Landmarks.of(landmark_texts, kernel),
                cost,
            )
            scorer = model.window_margins
            threshold = F.when(F.col("label"), _CONFIDENT_MARGIN).otherwise(
                -_CONFIDENT_MARGIN
            )
        return (
            _calibrate_text_scores(model, sample) if len(model.coefficients) else model
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 (toxic if >= 0.5) and a ``toxic_sentences`` count.

    Null texts and texts without words score 0. Every window is scored regardless of text length,
    and duplicate rows get the same result. Other columns pass through unless their names collide
    with the added columns. Empty input produces empty output.
    """
    return with_derived_columns(
        documents,
        _prediction_column(model, F.make_valid_utf8(named(text))),
        lambda prediction: {
            "toxicity": prediction["score"],
            "toxic_sentences": prediction["sentences"],
        },
    )


def _prediction_column(model: ToxicityModel, text: Column) -> Column:
    return make_text_udf(
        model.predict, "score double, evidence double, sentences long"
    )(text)


def _calibrate_text_scores(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    evidence = _prediction_column(model, F.col("text"))["evidence"].alias("evidence")
    examples = sample.select("label", evidence).toArrow().sort_by("evidence")
    targets = np.where(examples["label"].to_numpy(), 1, -1)
    (weight,), bias = fit_svm(
        examples["evidence"].to_numpy()[:, None], targets, cost=1.0
    )
    return replace(model, text_weight=float(weight), text_bias=bias)


def _build_seed_scorer(sample: DataFrame) -> WindowScorer:
    """Build a scorer from the toxic-to-clean document frequency ratio of a window's middle n-gram."""

    def get_distinct_ngrams(texts: Texts) -> pa.ListArray:
        sentences = Sentences.of(texts)
        ngrams, codes = np.unique(
            _byte_ngrams(sentences.spellings), return_inverse=True
        )
        text_indices = arrays.offsets_to_parent_indices(
            sentences.spellings.offsets[sentences.offsets]
        )
        text_indices, codes = np.divmod(
            arrays.distinct(text_indices << 32 | codes), 1 << 32
        )
        return arrays.to_list_array(
            arrays.parent_indices_to_offsets(text_indices, len(texts)), ngrams[codes]
        )

    ngram = F.explode(
        make_text_udf(get_distinct_ngrams, "array<long>")(F.col("text"))
    ).alias("gram")
    by_ngram = sample.select("label", ngram).filter(F.col("gram") >= 0).groupBy("gram")
    ngram_odds = by_ngram.agg(
        (F.count_if("label") / (1 + F.count_if(~F.col("label")))).alias("odds")
    )
    toxic_ngrams = ngram_odds.filter(F.col("odds") > 1).toArrow()
    vocabulary = toxic_ngrams["gram"].to_numpy()
    odds = np.append(np.asarray(toxic_ngrams["odds"]), 0)

    def score_windows(sentences: Texts) -> np.ndarray:
        ngram_scores = odds.astype(np.float32)[
            arrays.lookup_indices(vocabulary, _byte_ngrams(sentences))
        ]
        positions = np.flatnonzero(ngram_scores)
        window_scores = np.zeros_like(ngram_scores)
        sentence_starts = sentences.offsets[
            np.searchsorted(sentences.offsets, positions, "right") - 1
        ]
        window_starts = np.maximum(
            positions - (WINDOW_BYTES - _SEED_NGRAM_BYTES) // 2, sentence_starts
        )
        np.maximum.at(window_scores, window_starts, ngram_scores[positions])
        return window_scores

    return score_windows


def _byte_ngrams(texts: Texts) -> np.ndarray:
    """Encode the n-gram at each byte as an integer, or -1 if it runs past the end of its string."""
    padded = np.pad(texts.data, (0, _SEED_NGRAM_BYTES))
    ngrams = np.zeros(len(texts.data), np.int64)
    for offset in range(_SEED_NGRAM_BYTES):
        ngrams <<= 8
        ngrams |= padded[offset : offset + len(ngrams)]
    tail_lengths = np.minimum(texts.lengths, _SEED_NGRAM_BYTES - 1)
    ngrams[arrays.concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1
    return ngrams


def _select_training_windows(
    sample: DataFrame, scorer: WindowScorer, threshold: Column
) -> tuple[set[bytes], set[bytes]]:
    """Return the top-scoring window of each selected sentence, as (toxic, clean) sets.

    A sentence is selected if it scores highest in its text or exceeds ``threshold``, which may
    reference the text's ``label`` and ``worst`` (maximum score) columns.
    """

    def get_top_windows(texts: Texts) -> pa.ListArray:
        sentences = Sentences.of(texts)
        scores = scorer(sentences.spellings)
        windows = (
            sentences.peak_windows(scores, WINDOW_BYTES).to_arrow().cast(pa.binary())
        )
        top_windows = arrays.to_struct_array(
            score=sentences.peaks(scores), window=windows
        )
        return arrays.to_list_array(sentences.offsets, top_windows)

    top_windows = make_text_udf(
        get_top_windows, "array<struct<score: float, window: binary>>"
    )(F.col("text"))
    scored_texts = sample.select(
        "label", F.sort_array(top_windows, asc=False).alias("found")
    )
    candidates = scored_texts.withColumn("worst", F.get("found", 0)["score"])
    candidates = candidates.select(
        "label", "worst", F.posexplode("found").alias("place", "peak")
    )
    selected = candidates.filter(
        (F.col("place") == 0) | (F.col("peak.score") > threshold)
    )
    by_label = {True: set(), False: set()}
    for row in selected.select("label", "peak.window").toArrow().to_pylist():
        by_label[row["label"]].add(row["window"])
    return by_label[True], by_label[False]


def _choose_landmarks(
    positives: list[bytes], negatives: list[bytes], length: int, count: int
) -> Texts:
    """Select the most frequent ``length``-byte n-grams from toxic windows, then from clean ones."""

    def get_top_ngrams(windows: list[bytes], limit: int) -> list[bytes]:
        ngrams = (
            x[i : i + length]
            for x in windows
            for i in range(max(len(x) - length, 0) + 1)
        )
        return [ngram for ngram, _ in Counter(ngrams).most_common(limit)]

    ranked = [
        *get_top_ngrams(positives, count * 3 // 4),
        *get_top_ngrams(negatives, count),
    ]
    return _to_texts(list(dict.fromkeys(ranked))[:count])


def _fit_window_model(
    positives: list[bytes], negatives: Texts, landmarks: Landmarks, cost: float
) -> ToxicityModel:
    """Fit the window SVM with hard negative mining. After a random initial batch, negatives are
    added only if they violate the margin, since the others do not affect the solution.
    """
    rng = np.random.default_rng(0)
    whitening = landmarks.whitening()

    def extract_features(windows: Texts) -> list[np.ndarray]:
        chunks = (
            windows.part(*bounds)
            for bounds in arrays.iter_chunk_ranges(windows.offsets, 1 << 13)
        )
        return [
            (landmarks.similarities(chunk) @ whitening).astype(np.float32)
            for chunk in chunks
        ]

    augmented = [
        *positives,
        *(
            _insert_at_random(x, noise, rng)
            for x in positives
            for noise in (b"\0", b" ")
        ),
    ]
    features = extract_features(_to_texts(augmented))
    weights = None
    in_training_set = np.zeros(len(negatives), bool)
    margins = rng.random(len(negatives))
    while len(violators := np.flatnonzero(~in_training_set & (margins > -1))):
        hard_negatives = violators[
            np.argsort(-margins[violators], kind="stable")[:_HARD_NEGATIVE_BATCH_SIZE]
        ]
        in_training_set[hard_negatives] = True
        features += extract_features(
            Texts.of(negatives.to_arrow().take(hard_negatives))
        )
        features = [np.vstack(features)]
        targets = np.repeat([1, -1], [len(augmented), in_training_set.sum()])
        weights = np.append(*fit_svm(features[0], targets, cost, start=weights))
        model = ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))
        margins = model.window_margins(negatives)[negatives.offsets[:-1]]
    return model


def _to_texts(strings: list[bytes]) -> Texts:
    return Texts.of(pa.array(strings, pa.binary()))


def _insert_at_random(window: bytes, noise: bytes, rng: np.random.Generator) -> bytes:
    position = rng.integers(1, max(len(window), 2))
    return window[:position] + noise + window[position:]

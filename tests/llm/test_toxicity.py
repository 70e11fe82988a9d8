import math
import pickle
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tests.support.compare import collect_values
from tidegauge.llm import queries
from tidegauge.llm.sentences import Sentences
from tidegauge.llm.subsequence_kernel import Landmarks, SubsequenceKernel, fit_svm
from tidegauge.llm.texts import Texts
from tidegauge.llm.toxicity import WINDOW_BYTES, score_toxicity, train_toxicity_model

# Synthetic stand-ins for toxic words; none of them is a real insult.
INSULTS = ["snorkwump", "blartish", "quozzle"]
LETTERS = "abcdefghiklmnoprstu"


def make_labelled_df(spark, rows):
    return made_up.with_conflicting_columns(
        spark.createDataFrame(rows, "text string, toxic int")
    )


def make_sentence(seed: int, insult: str = "") -> str:
    words = made_up.words(9, seed, LETTERS)
    words.insert(random.Random(seed).randrange(9), insult)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_sentence(seed, INSULTS[seed % 3]), 1) for seed in range(90)]
    rows += [(make_sentence(seed), 0) for seed in range(100, 400)]
    rows += [(None, 1), ("", 1), (INSULTS[0], None), rows[0]]
    return pickle.loads(
        pickle.dumps(train_toxicity_model(make_labelled_df(spark, rows)))
    )


def subsequence_weights(data: bytes, kernel: SubsequenceKernel) -> Counter:
    weights = Counter()
    for start in range(len(data)):
        for tail_indices in combinations(
            range(start + 1, min(start + 4 + kernel.max_gap, len(data))), 3
        ):
            gap = tail_indices[-1] - start - 3
            weights[data[start], *(data[i] for i in tail_indices)] += kernel.decay**gap
    return weights


def test_kernel_counts_gapped_subsequences():
    kernel = SubsequenceKernel(decay=0.8, max_gap=3)
    strings = [" cat ", " cart ", "ththth", "a", "éaé", "abcdefghijkl", "abc efg"]
    vectors = [subsequence_weights(text.encode(), kernel) for text in strings]
    expected = [[sum(a[x] * b[x] for x in a) for b in vectors] for a in vectors]
    landmarks = Landmarks.of(texts := Texts.of(pa.array(strings)), kernel)
    features = landmarks.similarities(texts) @ landmarks.whitening()
    assert np.allclose(landmarks.similarities(texts), expected, atol=1e-6)
    assert np.allclose(features @ features.T, expected, atol=1e-5)


def test_scores_match_kernel_expansion_over_all_windows(spark, model, monkeypatch):
    kernel = model.landmarks.kernel
    landmark_vectors = [
        subsequence_weights(x, kernel)
        for x in model.landmarks.strings.to_arrow().to_pylist()
    ]

    def margin(window: bytes) -> float:
        weights = subsequence_weights(window, kernel)
        similarities = [
            sum(weights[x] * vec[x] for x in weights.keys() & vec.keys())
            for vec in landmark_vectors
        ]
        return model.bias + model.coefficients @ similarities

    def score(text: str) -> float:
        sentences = [
            f" {' '.join(x.split())} ".encode() for x in text.split(".") if x.strip()
        ]
        max_margins = [
            max(margin(x[i : i + WINDOW_BYTES]) for i in range(len(x)))
            for x in sentences
        ]
        evidence = sum(
            max(max_margin + 1, 0) for max_margin in sorted(max_margins)[-2:]
        )
        return 1 / (1 + math.exp(-3 * (model.text_bias + model.text_weight * evidence)))

    insults = ["", "quoz", "blar tish", "snorkwump"]
    texts = [
        " ".join(make_sentence(700 + n, word) for word in insults[:n])
        for n in range(1, 5)
    ]
    expected = pytest.approx([*map(score, texts)], abs=1e-5)
    assert (
        collect_values(
            score_toxicity(made_up.documents(spark, texts), model), "toxicity"
        )
        == expected
    )
    monkeypatch.setattr("tidegauge.llm.subsequence_kernel._BATCH_BYTES", 9)
    assert (
        model.predict(Texts.of(pa.array(texts))).field("score").to_pylist() == expected
    )


def test_svm_converges_to_optimum():
    features = np.random.default_rng(1).standard_normal((300, 5))
    labels = np.where(features[:, 0] + features[:, 1] ** 2 > 1, 1, -1)
    weights, bias = fit_svm(features, labels, cost=2.0)
    dual_coefs = 4.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert np.allclose(
        [*weights, bias], [*(dual_coefs @ features), dual_coefs.sum()], atol=1e-3
    )


def test_sentence_splitting_normalizes_obfuscated_text():
    texts = ["Go! W.o.r.d, ÉH. w o r d\nv1.2 x", None, "y no-one", "?"]
    sentences = Sentences.of(Texts.of(pa.array(texts)))
    normalized = [
        sentence.decode() for sentence in sentences.spellings.to_arrow().to_pylist()
    ]
    assert normalized == [" go ", " word éh ", " word ", " v1 2x ", " y no one "]
    assert sentences.offsets.tolist() == [0, 4, 4, 5, 5]


@pytest.mark.parametrize(
    ("inserted", "blank"), [("x", " "), (" ", " "), ("", "-"), ("", "")]
)
def test_detects_split_or_concatenated_insults(model, inserted, blank):
    def make_obfuscated_text(seed: int) -> str:
        insult = INSULTS[seed % 3]
        split_at = random.Random(seed).randrange(1, len(insult))
        return make_sentence(
            seed, insult[:split_at] + inserted + insult[split_at:]
        ).replace(" ", blank)

    scores = model.predict(
        Texts.of(pa.array(map(make_obfuscated_text, range(900, 990))))
    ).field("score")
    assert (np.asarray(scores) >= 0.5).mean() >= 0.9


def test_trains_on_long_texts_without_whitespace_or_punctuation(spark):
    def make_cjk_text(seed: int, insult: str) -> str:
        rng = random.Random(seed)
        characters = [chr(0x4E00 + rng.randrange(800)) for _ in range(480)]
        characters.insert(rng.randrange(480), insult)
        return "".join(characters)

    # Synthetic insult: these three characters do not form a real word.
    rows = [
        (make_cjk_text(seed, "龘靐齉" * (seed % 2)), seed % 2) for seed in range(260)
    ]
    cjk_model = train_toxicity_model(make_labelled_df(spark, rows[:200]))
    scores = collect_values(
        score_toxicity(make_labelled_df(spark, rows[200:]), cjk_model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [False, True] * 30


def test_peak_memory_is_proportional_to_unsegmented_text_size(model):
    text = Texts.of(pa.array(["".join(made_up.words(500_000, 1))]))
    tracemalloc.start()
    model.predict(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 25 * len(text.data)


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    variants = [
        *INSULTS,
        "SNORKxWUMP",
        "snorrkwump",
        "bl4artish",
        "q.u.o.z.z.l.e",
        "b l a r t i s h",
    ]
    toxic = [make_sentence(500 + seed, word) for seed, word in enumerate(variants)]
    clean = [make_sentence(seed) for seed in range(600, 800)]
    scores = collect_values(
        score_toxicity(made_up.documents(spark, toxic + clean), model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    long_text = made_up.random_text(40_000, 1)
    texts = [*made_up.EDGE_CASE_TEXTS, long_text, *[f"{long_text}. {INSULTS[0]}"] * 2]
    scored_df = score_toxicity(
        made_up.documents(spark, texts, [None] * len(texts)), model
    )
    assert collect_values(scored_df, "toxicity")[:4] == [0] * 4
    assert collect_values(scored_df, "toxic_sentences") == [0] * 9 + [1, 1]
    assert score_toxicity(made_up.documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(INSULTS[0], 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    fallback_model = train_toxicity_model(make_labelled_df(spark, rows))
    scored_df = score_toxicity(made_up.documents(spark, INSULTS), fallback_model)
    assert max(collect_values(scored_df, "toxicity")) < 0.5


def test_query_is_accurate_on_held_out_documents(spark, data_dir, sql, corpus):
    predictions = made_up.collect_by_key(queries.document_toxicity(spark, data_dir))
    assert predictions.keys() == corpus.keys()
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]]["predicted"])
        for row in sql("SELECT doc_id, toxic FROM labels")
        if predictions[row["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]

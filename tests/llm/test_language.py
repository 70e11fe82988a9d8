import math
import pickle
from collections import Counter, defaultdict
from unicodedata import category

import pytest

from tests.llm import made_up
from tests.support.compare import collect_values
from tidegauge.llm import queries
from tidegauge.llm.language import identify_languages, train_language_model

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defghé", "ru": "абвгд"}
LABELLED_TEXTS = [
    (made_up.random_text(80, seed, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(5)
]


def make_labelled_df(spark, rows):
    return made_up.with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "aa"), ("zzz", None), ("123", "xx"), LABELLED_TEXTS[0]]
    return pickle.loads(
        pickle.dumps(
            train_language_model(make_labelled_df(spark, LABELLED_TEXTS + edge_cases))
        )
    )


def features(word: str, length: int) -> list[str]:
    padded = f" {word} "
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_tokenize(text: str) -> list[str]:
    return "".join(x if category(x)[0] in "LM" else " " for x in text.lower()).split()


def build_reference_scorer(examples: list[tuple[str, str]]):
    """Build a pure-Python n-gram backoff scorer that returns a probability per language."""
    counts = [defaultdict(Counter) for _ in range(5)]
    word_counts = Counter(
        (word, lang)
        for text, lang in set(examples)
        for word in reference_tokenize(text)
    )
    for (word, lang), count in word_counts.items():
        for length, tables in enumerate(counts):
            for feature in features(word, length):
                tables[lang][feature] += count
    totals = [
        {lang: table.total() for lang, table in tables.items()} for tables in counts
    ]
    floors = [
        min(min(t.values()) / t.total() for t in tables.values()) / 10
        for tables in counts
    ]

    def score_text(text: str) -> dict[str, float]:
        mean_log_probs = Counter()
        words = reference_tokenize(text)
        for word in words:
            for n in (0, 4, 3, 2, 1):
                tables = counts[n].values()
                if seen := [
                    x for x in features(word, n) if any(x in table for table in tables)
                ]:
                    for lang, table in counts[n].items():
                        logs = [
                            math.log(table[x] / totals[n][lang] or floors[n])
                            for x in seen
                        ]
                        mean_log_probs[lang] += sum(logs) / len(seen) / len(words)
                    break
        likelihoods = {lang: math.exp(mean) for lang, mean in mean_log_probs.items()}
        return {
            lang: value / sum(likelihoods.values())
            for lang, value in likelihoods.items()
        }

    return score_text


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        LABELLED_TEXTS[0][0],
        "ded fed",
        "dddddddd xyz",
        "qéq defa",
        "вгдвгдвгд abc",
    ]
    result = made_up.collect_by_key(
        identify_languages(made_up.documents(spark, texts), model)
    )
    for key, text in enumerate(texts):
        scores = build_reference_scorer(LABELLED_TEXTS)(text)
        assert result[key]["language"] == max(scores, key=scores.get)
        assert result[key]["language_score"] == pytest.approx(
            max(scores.values()), abs=1e-5
        )


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    mostly_bb_text = made_up.random_text(
        9000, 7, ALPHABETS["aa"]
    ) + made_up.random_text(60_000, 8, ALPHABETS["bb"])
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "12 € ½ ́",
        "«АБВ»—ГД!",
        "«АБВ»—ГД!",
        mostly_bb_text,
    ]
    result = identify_languages(
        made_up.documents(spark, texts, [None] * len(texts)), model
    )
    languages = collect_values(result, "language")
    scores = collect_values(result, "language_score")
    assert (languages[:4], scores[:4]) == (["und"] * 4, [0] * 4)
    assert set(languages[4:8]) <= set(ALPHABETS)
    assert languages[8:] == ["und", "ru", "ru", "bb"]


def test_breaks_ties_by_language_name(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    result = identify_languages(made_up.documents(spark, ["same"]), tied_model)
    assert result.select("language", "language_score").collect() == [("a", 0.5)]


def test_learns_language_despite_millions_of_duplicates_and_nulls(spark):
    noise_df = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, '1', NULL) AS text", "'ru' AS lang"
    )
    trained_model = train_language_model(
        make_labelled_df(spark, LABELLED_TEXTS).select("text", "lang").union(noise_df)
    )
    result = identify_languages(made_up.documents(spark, ["вгд где"]), trained_model)
    assert collect_values(result, "language") == ["ru"]


def test_query_matches_unpruned_reference_model(spark, data_dir, sql):
    result = made_up.collect_by_key(queries.document_languages(spark, data_dir))
    rows = sql(
        "SELECT doc_id, text, lang FROM documents WHERE lang IS NOT NULL AND text <> ''"
    )
    train = [
        (row["text"], row["lang"])
        for row in rows
        if not result[row["doc_id"]]["held_out"]
    ]
    scorer = build_reference_scorer(train)
    for row in rows[::5]:
        scores = scorer(row["text"]) or {"und": 0}
        prediction = result[row["doc_id"]]
        assert prediction["score"] == pytest.approx(
            scores[prediction["lang_pred"]], abs=1e-5
        )
        assert prediction["score"] == pytest.approx(max(scores.values()), abs=1e-5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(made_up.documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    result = identify_languages(made_up.documents(spark, ["x"]), empty_model)
    assert collect_values(result, "language") == ["und"]


def test_query_is_accurate_on_held_out_documents(spark, data_dir, sql):
    result = made_up.collect_by_key(queries.document_languages(spark, data_dir))
    labelled_rows = sql(
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text <> ''"
    )
    is_correct = [
        result[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in labelled_rows
        if result[row["doc_id"]]["held_out"]
    ]
    assert len(is_correct) == pytest.approx(len(labelled_rows) / 3, rel=0.2)
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in result.values())

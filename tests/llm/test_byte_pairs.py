import base64
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from tests.plans.test_plan_shapes import physical_plan
from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tidegauge.llm import queries
from tidegauge.llm.byte_pairs import Vocabulary, decode_ids, encode_texts
from tidegauge.llm.pieces import CONTRACTIONS, SPLIT_PATTERN, pattern_splitter
from tidegauge.llm.texts import Texts

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks: dict, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encoded(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(Texts.of(pa.array(texts, pa.string()))).to_pylist()


@pytest.fixture(scope="module")
def ranks_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    return Vocabulary.read(ranks_file)


@pytest.fixture(scope="module")
def expected_ids(ranks_file):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    return tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


FRAGMENTS = [
    *CONTRACTIONS,
    *"'' \n\t\0\x1c\x85\xa0aSlre1²é語🙂.́",
    "  ",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_split_edge_cases_match_tiktoken(vocabulary, expected_ids, texts):
    assert encoded(vocabulary, texts) == [*map(expected_ids, texts)]


def test_encoding_matches_tiktoken_across_unicode_range(vocabulary, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode, 37)]
    texts = [f"{x}'s 1{x}  {x}" for x in map(chr, code_points)]
    assert encoded(vocabulary, texts) == [*map(expected_ids, texts)]


@pytest.mark.parametrize("seed", range(12))
def test_shuffled_ranks_and_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(50)}
    )
    token_ids = rng.sample(range(256, 400), len(tokens))
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(map(str.encode, tokens), token_ids, strict=True)
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 400))) for _ in range(60)]
    texts += [*tokens, *(token * 70 for token in tokens)]
    assert encoded(Vocabulary.of(ranks), texts) == [
        *map(tiktoken_encoder(ranks), texts)
    ]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, vocabulary, expected_ids):
    long_pieces = [
        "".join(made_up.words(60_000, 1)),
        " " * 30_001,
        " " + "ha" * 50_000,
        "語言" * 20_000,
    ]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *long_pieces,
        *[made_up.random_text(50_000, 2)] * 2,
    ]
    encoded_df = encode_texts(
        made_up.documents(spark, texts, [None] * len(texts)), vocabulary
    )
    for text, row in zip(
        texts, collect_rows(decode_ids(encoded_df, vocabulary)), strict=True
    ):
        assert row["token_ids"] == expected_ids(text or "")
        assert (row["decoded"].decode(), row["c`d"]) == (text or "", "c`d")
    empty_df = encode_texts(made_up.documents(spark, []), vocabulary)
    assert decode_ids(empty_df, vocabulary).collect() == []


def test_custom_split_pattern_matches_tiktoken(spark, ranks_file):
    pattern = r"(?i:'s|'ll)|[^\n\p{L}\p{N}]?(\p{L}+)|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+\n*|\s+(?!\S)|\s"
    custom_vocab = Vocabulary.read(ranks_file, pattern_splitter(pattern))
    ranks = {token: rank for rank, token in enumerate(custom_vocab.tokens.to_pylist())}
    rng = random.Random(5)
    reference_encode = tiktoken_encoder(ranks, pattern)
    texts = [*made_up.EDGE_CASE_TEXTS, "IT'S 1000000 (or 20000).\n\n"]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    ids = collect_values(
        encode_texts(made_up.documents(spark, texts), custom_vocab), "token_ids"
    )
    assert ids == [reference_encode(text or "") for text in texts]


def test_rejects_split_pattern_that_skips_characters():
    with pytest.raises(ValueError, match="every character"):
        encoded(
            Vocabulary.of(SINGLE_BYTE_RANKS, pattern_splitter(r"\w*")), ["two words"]
        )


def test_replaces_invalid_utf8_and_existing_output_columns(spark, vocabulary):
    # The 0xFF byte is deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT cast(x'61FF62' AS string) AS text, 1 AS token_ids, 2 AS decoded"
    )
    result = decode_ids(encode_texts(df, vocabulary), vocabulary)
    assert (result.columns, collect_values(result, "decoded")) == (
        df.columns,
        ["a�b".encode()],
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 300], [], None, [104, None], [-1], [299], [301], [195]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<long>"
    ).coalesce(1)
    decoded = collect_values(
        decode_ids(df, Vocabulary.of(SINGLE_BYTE_RANKS | {b"ey": 300})), "decoded"
    )
    assert decoded == [b"hey", b"", None, None, None, None, None, b"\xc3"]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.of({b"a": 0})


def test_query_matches_tiktoken_without_shuffle(spark, data_dir, corpus, expected_ids):
    def summarize(text: str) -> dict:
        ids = expected_ids(text)
        return {
            "n_tokens": len(ids),
            "ids_sha256": brute_force.text_digest(",".join(map(str, ids))),
            "decoded_sha256": brute_force.text_digest(text),
        }

    result = queries.document_tokens(spark, data_dir)
    plan = physical_plan(result)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (2, 0)
    assert_same_rows(
        result, [{"doc_id": key, **summarize(x or "")} for key, x in corpus.items()]
    )

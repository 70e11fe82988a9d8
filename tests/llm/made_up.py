"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edge-case inputs that every operator must handle, in this order.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "!!! ... ???",
    "x",
    "Ünï çødé 日本語 🙂",
    "a\x00b\x0bc",
    "z" * 70_000,
]

# Names that collide with operators' intermediate or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row node root id size rank block shard slot score label labels key found hits spans host rule "
    "n_words copies language toxicity fingerprint stratum a.b c`d"
).split()


def words(count: int, seed: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words of two to seven letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(count: int, seed: int, alphabet: str = "abcdefghij") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(count, seed, alphabet))


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame including ``CONFLICTING_COLUMNS``. IDs start at 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column from ``CONFLICTING_COLUMNS``, using its name as the value."""
    return df.select(
        "*", *[F.lit(x).alias(x) for x in CONFLICTING_COLUMNS if x not in df.columns]
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key

"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
returns a DataFrame. All stages except the last preserve the input columns. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. Every stage accepts nulls,
duplicate rows, extra columns and empty input; see the stage and operator docstrings for how
these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import language, mixing
from tidegauge.llm.decontamination import find_contamination
from tidegauge.llm.frames import unwrap_rows, wrap_rows
from tidegauge.llm.near_dedup import drop_near_duplicates
from tidegauge.llm.queries import SHARDS, STANDARD_MIX, read_table
from tidegauge.llm.sharding import assign_shards
from tidegauge.scratch import ScratchWorkspace, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language probability below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label. If there are none, languages cannot
    be scored, so every document containing a letter is kept.
    """
    model = language.train_language_model(docs)
    if not len(model.languages):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored_df.filter(F.col("language_score") >= MIN_LANGUAGE_SCORE))


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping each cluster's lowest ID.

    Duplicate rows are kept once. Documents with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Items shorter than 10 words must match in full. Documents with no words are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned_df = find_contamination(
        wrap_rows(docs, text=F.col("text")), benchmark, window_words=10
    )
    return unwrap_rows(scanned_df.filter(F.size("spans") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to ``STANDARD_MIX``, emitting zero to two copies of each.

    Documents with a null source are treated as a separate source.
    """
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    mixed_df = mixing.mix_sources(
        wrapped_df, size=mixing.word_count(F.col("row.text")), **STANDARD_MIX
    )
    return unwrap_rows(mixing.explode_copies(mixed_df))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, placing copies of a document half a shard apart."""
    return assign_shards(docs, SHARDS, laps=STANDARD_MIX["max_repeats"])


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_first_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with ScratchWorkspace(spark, "corpus-stages") as workspace:
        for stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")

"""Queries that run the corpus operators on a data directory, with one row of metrics per input row.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``embeddings``. Every query takes ``(spark, data_dir)`` and reads its tables in full.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import array_sum
from tidegauge.llm import byte_pairs, language, licenses, mixing, sharding, toxicity
from tidegauge.llm.decontamination import find_contamination
from tidegauge.llm.embedding_dedup import find_similar_vectors
from tidegauge.llm.lexical_search import search
from tidegauge.llm.near_dedup import find_near_duplicates
from tidegauge.llm.periodic_runs import find_periodic_runs
from tidegauge.llm.search_index import build_search_index
from tidegauge.llm.substring_dedup import remove_repeated_substrings
from tidegauge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tidegauge.scratch import materialize

SHARDS = 8

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Source weights cycle through 3, 1 and 2, and the total budget is 1.5 times the corpus size.
STANDARD_MIX = {
    "weights": mixing.round_robin_weights([3, 1, 2]),
    "budget": 1.5,
    "max_repeats": 2,
}

STANDARD_URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links and group within its label, at a cosine threshold of 0.93."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_similar_vectors(embeddings, cosine=0.93, within="label")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, x) for x in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, count the removals and hash the rest."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        array_sum(lengths).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(doc_stats.withColumn("law", F.lit("key")), SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(F.col("doc_id"), SHARDS + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on 5-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, similarity=0.85, shingle_words=5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document by phrase and template matching."""
    phrases = F.col("phrase_notices")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(phrases), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(
        documents.select("doc_id", "text"), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one fifth of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    texts = documents.select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = toxicity.train_toxicity_model(
        toxicity.sample_labelled_documents(texts, labels)
    )
    return toxicity.score_toxicity(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words the standard mix samples per document, with its source's size and target."""
    size = mixing.word_count(F.col("text")).alias("size")
    sizes = read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    mixed = mixing.mix_sources(
        materialize(sizes, "sizes"), size=F.col("size"), **STANDARD_MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", sampled_words)


def classify_pages(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Classify each page's URL with the standard rules, falling back to the block list."""
    classified = classify_urls(
        pages.select("page_id", "url"), block_list, STANDARD_URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs of at least 12 words: count, longest run and digests.

    Ties for the longest run go to the earliest start. Its columns are null if there are no runs.
    """

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    runs = F.col("runs")
    lengths = F.col("runs.length")
    longest = F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    return find_periodic_runs(documents.select("doc_id", "text"), min_words=12).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(F.transform(runs, format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_search_index(
        read_table(spark, data_dir, "documents"), k1_tenths=8, b_percent=75
    )
    results = search(index, read_table(spark, data_dir, "benchmark"), k=10)
    return results.withColumnRenamed("query_id", "item_id")


def document_tokens(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text.

    ``ranks_file`` defaults to the multilingual ranks file in ``TOKENIZER_DIR``.
    """
    path = ranks_file or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    vocabulary = byte_pairs.Vocabulary.read(path)
    encoded = byte_pairs.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return byte_pairs.decode_ids(
        encoded.select("doc_id", "token_ids"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds

"""Predefined pipelines that run the corpus operators over the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    replace,
    sha2,
    when,
)

from gaugehouse.llm.decontamination import find_contamination
from gaugehouse.llm.extraction import extract_main_text
from gaugehouse.llm.frames import read_table
from gaugehouse.llm.language import LanguageModel
from gaugehouse.llm.line_windows import remove_repeated_lines
from gaugehouse.llm.mixing import (
    Mixture,
    MixtureTargets,
    fit_mixture,
    tempered_source_weights,
)
from gaugehouse.llm.nbsvm import NBSVM, score_quality
from gaugehouse.llm.near_duplicates import LSHForestConfig, find_near_duplicate_groups
from gaugehouse.llm.neighbours import ProjectionIndex
from gaugehouse.llm.sharding import assign_shards
from gaugehouse.llm.training import is_held_out, sample_labelled_texts

# Target fraction of tokens for each domain in the training mixture.
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}


def extract_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the article text from each page, removing boilerplate."""
    articles = extract_main_text(read_table(spark, table_dir, "pages"))
    leading_cols = "page_id", "url", "text"
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        *leading_cols, n_chars, *articles.drop(*leading_cols).columns
    )


def find_near_duplicate_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, table_dir, "documents"), LSHForestConfig(shingle_words=4)
    )


def deduplicate_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        "text",
        "n_removed_lines",
        F.size("removed_spans").alias("n_removed_spans"),
    )


def find_nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, table_dir, "embeddings")
    return ProjectionIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def measure_benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, table_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        F.size("spans").alias("n_spans"),
    )


def compute_quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the IDs from training."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(col("doc_id"), n_folds=3, fold=1)
    scored = score_quality(
        docs, read_table(spark, table_dir, "labels").filter(~held_out)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predict_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the IDs from training."""
    docs = read_table(spark, table_dir, "documents")
    held_out = is_held_out(col("doc_id"), n_folds=4, fold=2)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def assign_balanced_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size by language, length and line count."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    n_bytes = octet_length("text")
    n_line_breaks = n_bytes - octet_length(replace("text", lit("\n")))
    checksummed = docs.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")).cast("binary"))
    )
    dimensions = "lang", log1p(n_bytes), log1p(n_line_breaks)
    return assign_shards(checksummed, dimensions, n_shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_mixing_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute sampling rates for a mostly clean, corpus-sized mix with tempered source weights."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", "source")
    mixture = fit_training_mixture(
        docs, read_table(spark, table_dir, "labels"), size=1.0, max_rate=4.0
    )
    posterior_cols = (
        col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(DOMAIN_WEIGHTS)
    )
    return mixture.docs.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "n_copies"
    )


def fit_training_mixture(
    docs: DataFrame, labels: DataFrame, *, size: float | None, max_rate: float
) -> Mixture:
    """Fit a mixture of ``docs`` to `DOMAIN_WEIGHTS` and tempered source weights.

    Domains are predicted by a classifier trained on ``labels``.
    """
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when(col("quality") == 1, "clean")
    )
    classifier = NBSVM.fit(
        sample_labelled_texts(docs, labels, domain), list(DOMAIN_WEIGHTS)
    )
    targets = MixtureTargets(
        DOMAIN_WEIGHTS, tempered_source_weights(docs), size, max_rate
    )
    return fit_mixture(docs, classifier, targets)

"""Corpus jobs that read tables from a directory and return one report row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from dryspell.llm import tables
from dryspell.llm.decontamination import flag_contamination
from dryspell.llm.exact_duplicates import collapse_whitespace, find_exact_duplicates
from dryspell.llm.languages import fit_language_model, identify_languages
from dryspell.llm.licence_templates import BASE_TEMPLATES
from dryspell.llm.licences import scan_licences
from dryspell.llm.line_templates import drop_template_lines
from dryspell.llm.mixing import plan_mix
from dryspell.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from dryspell.llm.style_tree import extract_main_text
from dryspell.llm.token_shards import checksum_token_shards, write_token_shards
from dryspell.llm.toxicity import fit_toxicity_model, score_toxicity


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as bit-packed token ids and return their stored locations and checksums."""
    documents = tables.read_documents(spark, data_dir)
    return checksum_token_shards(write_token_shards(documents, output_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return find_near_duplicates(
        tables.read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, and report those templates."""
    return drop_template_lines(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        array_join(array_distinct("dropped.template"), "\n").alias("templates"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    return plan_mix(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and its first and last base-template match positions.

    ``score`` is the highest match score, or 0 if there are no matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_names = [template.name for template in BASE_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))
    return scan_licences(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after collapsing whitespace, with a SHA-256 digest for auditing."""
    normalised_df = tables.read_documents(spark, data_dir).select(
        "doc_id", collapse_whitespace(col("text")).alias("text")
    )
    hashed_df = normalised_df.withColumn("text_sha256", sha2("text", 256))
    return find_exact_duplicates(hashed_df, carry=["text_sha256"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with half a benchmark item or 13 consecutive words of it, and report the item."""
    documents = tables.read_documents(spark, data_dir)
    return flag_contamination(documents, tables.read_benchmark(spark, data_dir))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = tables.read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~tables.held_out()))
    return identify_languages(documents, model).select(
        "doc_id",
        tables.held_out(),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    documents = tables.read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, tables.read_training_labels(spark, data_dir))
    scores_df = score_toxicity(documents, model)
    return scores_df.select("doc_id", tables.held_out(), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    texts_df = extract_main_text(tables.read_pages(spark, data_dir))
    return texts_df.withColumn("n_chars", char_length("text").cast("long"))

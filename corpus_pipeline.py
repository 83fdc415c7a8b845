"""Five-stage pipeline that converts a raw corpus into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last preserve the input
columns. Null and empty texts pass the three filters (unless the model scores empty text as toxic)
and are dropped during mixing because they have no words. Every stage returns an empty result for
empty input. See the operator docstrings for other edge cases.

Usage: ``python corpus_pipeline.py --input <folder> --output <folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dryspell.llm import tables
from dryspell.llm.decontamination import drop_contaminated
from dryspell.llm.mixing import apply_mix
from dryspell.llm.near_duplicates import drop_near_duplicates
from dryspell.llm.token_shards import checksum_token_shards, write_token_shards
from dryspell.llm.toxicity import drop_toxic, fit_toxicity_model
from dryspell.session import create_session
from dryspell.sources.outputs import OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all scoring 0.3 or higher."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, tables.read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the first per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item or 13 consecutive words from one."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to source weights of 5, 2 and 1, assigned in turn."""
    return apply_mix(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as token IDs and return the location and checksum of the stored data."""
    return checksum_token_shards(write_token_shards(docs, output_dir))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's manifest.

    Each stage's output is written to Parquet under the stage name and read back by the next stage.
    Token IDs are written to the ``tokens`` subdirectory. ``output_dir`` defaults to a new directory
    in shared storage.
    """
    outputs = OutputFolder(spark, output_dir)
    docs = tables.read_documents(spark, sf_dir)
    *selection_stages, (final_name, final_stage) = STAGES
    for name, stage in selection_stages:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return outputs.write(
        final_name, final_stage(spark, docs, sf_dir, outputs.path("tokens"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, mix and tokenize a text corpus."
    )
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to store the stages in"
    )
    options = parser.parse_args()
    run(create_session(), options.input, options.output).show()

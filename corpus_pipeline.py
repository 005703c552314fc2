"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing its model's training
tables. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sparkrisk.llm.language import filter_by_language
from sparkrisk.llm.packing import pack_chunks
from sparkrisk.llm.quality import filter_by_quality
from sparkrisk.llm.queries import (
    fit_language_model,
    fit_quality_model,
    build_training_chunks,
)
from sparkrisk.llm.simhash import drop_near_duplicates
from sparkrisk.llm.substrings import drop_repeated_spans
from sparkrisk.llm.tables import read_corpus_table
from sparkrisk.scratch import store
from sparkrisk.session import build_session


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or for which no known language reaches a probability of 0.5."""
    return filter_by_language(docs, fit_language_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words, and drop documents that end up empty."""
    deduped_df = drop_repeated_spans(docs, window_words=35)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ``ids``, into sequences of 2,048 tokens."""
    return pack_chunks(build_training_chunks(docs)).selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, store(docs) if stage_index else docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed chunks to Parquet."""
    parser = ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument("--output", required=True, help="new Parquet folder")
    arguments = parser.parse_args(argv)
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()

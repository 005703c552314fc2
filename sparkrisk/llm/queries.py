"""Queries that run the corpus operators on a directory of tables, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm import (
    bpe,
    exact_search,
    forest_search,
    language,
    packing,
    quality,
    simhash,
    substrings,
    urls,
)
from sparkrisk.llm.tables import is_held_out, read_corpus_table, get_tokenizer_path
from sparkrisk.llm.vectors import Vectors
from sparkrisk.operators.joins import lookup_join

# Explicit URL rules as (verdict, host, path prefix).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product after quantizing to steps of 1/64."""
    vectors = exact_search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return exact_search.top_inner_products(vectors, vectors.where("id % 20 = 0"), k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35 or more words; return per-document word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the quality of pages with the same path template.

    The last number in a page's path is its document id, and the page inherits that document's label.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    _, path = urls.split_url(col("url"))
    url_doc_ids = pages.select(
        "url",
        regexp_extract(path, r"(?<!\d)(\d++)\D*+$", 1).try_cast("long").alias("doc_id"),
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("min(quality) = 0 AS is_bad"))
    )
    template_tree = urls.learn_templates(lookup_join(url_doc_ids, labels, ["doc_id"]))
    classified = urls.classify_urls(
        pages, template_tree, create_local_dataframe(spark, URL_RULES, urls.RULE_SCHEMA)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th embedding. Zero vectors are excluded."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = Vectors.of(embeddings.where("exists(embedding, x -> x != 0)"))
    return forest_search.find_nearest_neighbours(
        forest_search.build_forests(vectors), vectors.where("id % 100 = 0"), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the held-out third."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, fit_quality_model(spark, data_dir))
    scored = scored.select(
        "doc_id", is_held_out().alias("held_out"), col("quality_score").alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe(get_tokenizer_path("byte_bpe_50k.json"))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out third."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predictions = language.identify_language(
        documents, fit_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document chunk after packing into 2,048-token training sequences."""
    return packing.pack_chunks(
        build_training_chunks(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )


def fit_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification model on all documents that aren't held out."""
    return language.train_language_model(
        read_corpus_table(spark, data_dir, "documents").where(~is_held_out())
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on labelled documents that aren't held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of word-level token ids, adding a checksum of each chunk's ids as ``ids_crc32``."""
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path("word_bpe_49k.json")
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))

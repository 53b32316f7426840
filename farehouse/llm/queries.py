"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.fingerprints import quartile_digest
from farehouse.llm.language import fit_language_model
from farehouse.llm.mixing import Mixture, plan_mix
from farehouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from farehouse.llm.neighbours import build_index
from farehouse.llm.packing import tokenize_into_pieces, pack_pieces
from farehouse.llm.sharding import assign_shards
from farehouse.llm.style_tree import extract_main_text
from farehouse.llm.warc.pages import archive_pages, read_archived_pages
from farehouse.storage.scratch import create_scratch_folder

SHARDS = 24
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "byte_bpe_50k.json"
MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_epochs=2, shards=SHARDS)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, split by language, source and length."""
    dimensions = ["lang", "source", F.log1p(F.octet_length("text"))]
    assigned = assign_shards(
        _read_table(spark, sf_dir, "documents"), dimensions, shards=SHARDS
    )
    law = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quartile digest, for comparison with `digest_similarity`."""
    fingerprint = quartile_digest("text").alias("fingerprint")
    return _read_table(spark, sf_dir, "documents").select("doc_id", fingerprint)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = _read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = fit_language_model(docs.where(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_table(spark, sf_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch folder and read the archive back."""
    path = str(create_scratch_folder(spark).qualified())
    archive_pages(_read_table(spark, sf_dir, "pages"), path, revisit_from_bytes=1000)
    return read_archived_pages(spark, path)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(_read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the production mixture."""
    plan = plan_mix(_read_table(spark, sf_dir, "documents"), MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document piece."""
    return pack_documents(_read_table(spark, sf_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer in `tokenizer_dir` (default `$TOKENIZER_DIR`)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.where(F.col("vec_id") % 50 == 0), k=5)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

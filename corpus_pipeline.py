"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones, and all handle empty input. Every result is written to the shared
checkpoint directory, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.language import fit_language_model
from farehouse.llm.mixing import mix_documents
from farehouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from farehouse.llm.queries import MIXTURE, pack_documents
from farehouse.llm.secret_scan import SecretScanner
from farehouse.storage.scratch import materialize, create_scratch_folder, scratch_scope

# Prose in a known language scores near 1, an even mix of two near 0.5, and other scripts near 0.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop low-confidence texts.

    Null texts and texts without letters are always dropped. With no labels, all others are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Keep all texts without words."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Rows with null text or no secrets are unchanged."""
    redacted_text = SecretScanner().redacted(F.col("text").cast("string"))
    column_updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        length = F.when(
            redacted_text != F.col("text"), F.length(redacted_text)
        ).otherwise(F.col("n_chars"))
        column_updates["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(column_updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source mixture. Drop texts without words."""
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, duplicates included, into sequences. Null text is one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in that folder, and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoint_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), checkpoint_dir / name)
    return docs

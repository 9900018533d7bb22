"""Jobs that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import find_exact_duplicates, sha256
from salesmart.llm.language_id import identify_languages, train_identifier
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.mixing import MixConfig, plan_mix, cyclic_weights
from salesmart.llm.near_dedup import NearDedupConfig, find_near_duplicates
from salesmart.llm.quality import score_quality, train_quality_model
from salesmart.llm.sharding import assign_shards
from salesmart.llm.tokenization import ID_BYTES, PieceTokenizer
from salesmart.sources.sheets import table_path

NUM_SHARDS = 40
QUALITY_CUTOFF = 0.3
TRAINING_MIX = MixConfig(cyclic_weights(5, 2, 1), scale=1.5, max_repeats=2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the 32,000-piece tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return PieceTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) % `num_folds` is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of five-word shingles."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir), NearDedupConfig(threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, and its source's target."""
    allocations = plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX).accounts()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size.

    `grown_shard` is null: adding a shard moves every boundary, so no assignment is guaranteed then.
    """
    return assign_shards(read_corpus_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and canonical id, ignoring whitespace."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    digest = F.col("digest").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(
        docs, train_identifier(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model, cutoff=QUALITY_CUTOFF)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = load_default_tokenizer(tokenizer_dir).round_trip(
        F.col("text"), packed=True
    )
    return read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(round_trip["ids"]) / ID_BYTES).cast("long").alias("n_tokens"),
        sha256(round_trip["ids"]).alias("ids_sha256"),
        sha256(round_trip["decoded"]).alias("decoded_sha256"),
    )

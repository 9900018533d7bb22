"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including extra ones. Every stage handles nulls, empty
or long texts, duplicate rows and empty input; see each stage's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.jobs import TRAINING_MIX, read_corpus_table, load_default_tokenizer
from salesmart.llm.language_id import train_identifier
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.mixing import plan_mix
from salesmart.llm.near_dedup import drop_near_duplicates
from salesmart.llm.scratch import materialize_result
from salesmart.llm.text import WORD_PATTERN


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop documents that match no language.

    Null texts and texts without letters are dropped. Rows with a null `lang` are still classified.
    """
    prediction = train_identifier(docs).verdict(F.col("text"))
    return docs.filter(~prediction["rejected"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and recompute `n_chars`.

    Documents that lose all their words are dropped. Documents that had no words are unchanged.
    """
    deduped_df = dedup_lines(_pack_rows(docs))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _unpack_rows(filtered_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are reduced to one. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle the training mix. A document appears once for each time it is sampled.

    Texts without words are never sampled, and a null source is treated as a separate source.
    """
    return _unpack_rows(
        plan_mix(docs, TRAINING_MIX).documents(_pack_rows(docs, "source"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count, and whether decoding reproduces the text.

    A null text is treated as empty and yields only the BOS and EOS ids.
    """
    round_trip = load_default_tokenizer().round_trip(F.col("text"))
    return docs.select(
        "doc_id",
        "lang",
        "source",
        round_trip["ids"].alias("token_ids"),
        F.size(round_trip["ids"]).cast("long").alias("n_tokens"),
        (round_trip["decoded"] == F.coalesce("text", F.lit(""))).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack everything but the text into a `row` struct, so operator columns cannot overwrite it."""
    row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", *extra_cols, row.alias("row"))


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")

"""Load CSV sales extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.cleaning import dedup_by_key
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import bloom_prefilter
from salesmart.schemas import ORDER_COLUMNS
from salesmart.session import output_folder, store
from salesmart.sources.exports import write_parquet
from salesmart.sources.extracts import parse_extracts
from salesmart.sources.sheets import read_table

LINE_KEY = ["file_name", "line_no"]


def csv_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV lines in `extract_lines`, and quarantine rejected lines with a reason."""
    lines = read_table(spark, data_dir, "extract_lines")
    return load_extracts(lines, output_folder(spark, output_dir, "extracts"))


def load_extracts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each order's first valid line to `orders`, and all other lines to `quarantine`.

    Quarantined lines keep their raw text. Returns every line with its `status`: `loaded`,
    `duplicate` or the error reported by `parse_extracts`.
    """
    records = store(parse_extracts(lines))
    valid = records.filter(F.isnull("fault"))
    deduplicated = dedup_by_key(valid, ["order_id"], *LINE_KEY)
    loaded = write_parquet(
        deduplicated.select(*LINE_KEY, *ORDER_COLUMNS), output_dir, "orders"
    )

    # Only repeated order ids can have duplicates, so prefilter to avoid shuffling most line text.
    duplicate_ids = valid.groupBy("order_id").count().filter("count > 1")
    candidates, retained = (
        bloom_prefilter(df, duplicate_ids, ["order_id"]) for df in (valid, loaded)
    )
    duplicates = candidates.join(retained, LINE_KEY, "left_anti")
    rejected = union_by_name([records.filter(F.isnotnull("fault")), duplicates])
    rejected = rejected.withColumn(
        "status", F.coalesce("fault", F.lit("duplicate"))
    ).drop("fault")
    quarantined = write_parquet(rejected, output_dir, "quarantine")

    all_lines = union_by_name(
        [loaded.withColumn("status", F.lit("loaded")), quarantined]
    )
    return all_lines.select(*LINE_KEY, "status", *ORDER_COLUMNS)

"""Update the product master from the product lists in the submitted workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.model import strict_model
from salesmart.operators.cleaning import drop_null_rows, select_rename
from salesmart.operators.frames import union_by_name
from salesmart.schemas import model_schema
from salesmart.session import cached, output_folder
from salesmart.sources.sheets import read_table
from salesmart.sources.stored_tables import StoredTable
from salesmart.sources.workbooks import (
    file_precedence_order,
    promote_headers,
    read_workbooks,
    tabs_for_sheets,
)

PRODUCT_ATTRIBUTES = ("product_name", "unit_cost", "list_price")
STORED_PRODUCT_SCHEMA = model_schema(
    "product_id", *PRODUCT_ATTRIBUTES, "modified_at", "file_id", "row_id"
)


def product_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product lists of all readable workbooks into a stored product table.

    The product sheet seeds products missing from the table. After that the latest file takes
    precedence, and rows are never deleted. Returns every product with an `action` (`inserted`,
    `updated` or `unchanged`) relative to the product sheet.
    """
    folder = output_folder(spark, output_dir, "product-master")
    products = StoredTable(
        spark, f"{folder}/products", ["product_id"], STORED_PRODUCT_SCHEMA
    )
    master = (
        strict_model(spark, data_dir)
        .master("product")
        .select("product_id", *PRODUCT_ATTRIBUTES)
    )
    with cached(
        _read_product_rows(read_table(spark, data_dir, "workbook_files"))
    ) as updates:
        candidates = union_by_name([master, updates])
        products.upsert(
            products.next_batch(), candidates, *file_precedence_order(), "row_id"
        )

    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    action = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") == attributes, "unchanged")
        .otherwise("updated")
    )
    originals = master.select("product_id", attributes.alias("original"))
    joined = products.read().join(originals, "product_id", "left")
    source_file = F.col("file_id").alias("source_file_id")
    return joined.select(
        "product_id", *PRODUCT_ATTRIBUTES, source_file, action.alias("action")
    )


def _read_product_rows(files: DataFrame) -> DataFrame:
    """Read the rows with a non-null id from every product tab that has the required columns."""
    decoded = read_workbooks(
        files.drop("file_path"), tabs_for_sheets(["product_sheet"])
    )
    required = ["product_id", "product_name", "unit_cost", "current_price"]
    rows = select_rename(
        promote_headers(decoded, "product_sheet", required), STORED_PRODUCT_SCHEMA.names
    )
    return drop_null_rows(rows, ["product_id"])

"""Schemas of the raw sheets and their column mappings to the model."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(19, 4)
AMOUNT = DecimalType(38, 4)
WEIGHT = DecimalType(9, 6)
FRACTIONAL_QUANTITY = DecimalType(25, 6)


class SchemaMismatchError(ValueError):
    """Raised when an input does not match the expected schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHEET_SCHEMAS = {
    "order_rows": schema_of(
        row_id=LONG,
        sheet_name=TEXT,
        loaded_at=TIMESTAMP,
        order_id=TEXT,
        product_id=TEXT,
        location_id=TEXT,
        sales_person_id=TEXT,
        customer_id=TEXT,
        order_date=DATE,
        quantity=LONG,
        price=MONEY,
    ),
    "product_sheet": schema_of(
        product_id=TEXT,
        product_name=TEXT,
        unit_cost=MONEY,
        original_sale_price=MONEY,
        discount=MONEY,
        current_price=MONEY,
        taxes=MONEY,
    ),
    "location_sheet": schema_of(
        location_id=TEXT,
        location_name=TEXT,
        county=TEXT,
        state_code=TEXT,
        state_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        population=LONG,
        households=LONG,
        median_income=LONG,
    ),
    "customer_sheet": schema_of(customer_id=TEXT, customer_name=TEXT),
    "salesperson_sheet": schema_of(salesperson_id=TEXT, salesperson_name=TEXT),
    "budget_sheet": schema_of(
        sheet_row=LONG,
        location_id=TEXT,
        budget_name=TEXT,
        revenue=MONEY,
        column_d=TEXT,
        column_e=TEXT,
        month_short=TEXT,
        month_number=LONG,
        allocation=WEIGHT,
    ),
}

UPLOAD_SCHEMAS = {
    "workbook_files": schema_of(
        file_id=LONG, file_path=TEXT, modified_at=TIMESTAMP, file_bytes=BinaryType()
    ),
    "extract_lines": schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT),
}

INPUT_SCHEMAS = {**SHEET_SCHEMAS, **UPLOAD_SCHEMAS}

# Source workbook tabs for each raw sheet. The sales tabs are listed in read order.
WORKBOOK_TABS = {
    "order_rows": ("2021 Sales", "2022 Sales", "2023 Sales"),
    "product_sheet": ("Products",),
    "location_sheet": ("Locations",),
    "customer_sheet": ("Customers",),
    "salesperson_sheet": ("Sales People",),
    "budget_sheet": ("Budgeting",),
}

# Maps each raw column to its header in workbooks and CSV extracts.
HEADERS = {
    "order_rows": {
        "order_id": "Order ID",
        "product_id": "Product ID",
        "location_id": "Location ID",
        "sales_person_id": "Sales Person ID",
        "customer_id": "Customer ID",
        "order_date": "Order Date",
        "quantity": "Quantity",
        "price": "Price",
    },
    "product_sheet": {
        "product_id": "Product ID",
        "product_name": "Product Name",
        "unit_cost": "Cost",
        "original_sale_price": "Original Sale Price",
        "discount": "Discount",
        "current_price": "Current Price",
        "taxes": "Taxes",
    },
    "location_sheet": {
        "location_id": "Location ID",
        "location_name": "Name",
        "county": "County",
        "state_code": "State Code",
        "state_name": "State",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "population": "Population",
        "households": "Households",
        "median_income": "Median Income",
    },
    "customer_sheet": {"customer_id": "Customer ID", "customer_name": "Customer Name"},
    "salesperson_sheet": {
        "salesperson_id": "Salesperson ID",
        "salesperson_name": "Salesperson Name",
    },
    "budget_sheet": {
        "location_id": "Location ID",
        "budget_name": "Name",
        "revenue": "Revenue",
        "month_short": "Month",
        "month_number": "Month Number",
        "allocation": "Monthly Allocation2",
    },
}

# Raw columns that are renamed in the model.
MODEL_COLUMN_RENAMES = {
    "sales_person_id": "salesperson_id",
    "price": "unit_price",
    "current_price": "list_price",
    "location_name": "city",
    "budget_name": "budget_label",
    "revenue": "annual_budget",
}

# Model names of the eight order columns, and the four required for an order to be valid.
ORDER_COLUMNS = tuple(
    MODEL_COLUMN_RENAMES.get(name, name) for name in HEADERS["order_rows"]
)
REQUIRED_ORDER_COLUMNS = ("order_id", "order_date", "quantity", "unit_price")

# The key column and display name column of each dimension.
DIMENSION_KEYS = {
    "product": "product_id",
    "location": "location_id",
    "salesperson": "salesperson_id",
    "customer": "customer_id",
}
DIMENSION_NAME_COLUMNS = {
    "product": "product_name",
    "location": "city",
    "salesperson": "salesperson_name",
    "customer": "customer_name",
}

# Data types of the model columns: input columns plus persisted derived columns.
MODEL_TYPES = {
    MODEL_COLUMN_RENAMES.get(field.name, field.name): field.dataType
    for schema in INPUT_SCHEMAS.values()
    for field in schema
} | {
    "line_sales": AMOUNT,
    "sales": AMOUNT,
    "profit": AMOUNT,
    "orders": LONG,
    "year": LONG,
    "month_start": DATE,
    "customer_label": TEXT,
    "reason": TEXT,
}


def model_schema(*names: str, **overrides: DataType) -> StructType:
    """Build a schema from model columns. `overrides` appends columns or replaces their types."""
    return schema_of(**{name: MODEL_TYPES[name] for name in names} | overrides)

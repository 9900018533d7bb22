"""Streaming jobs. Each function processes the new data in a folder and returns the result."""

from salesmart.streaming.load_monitor import stream_load_monitor
from salesmart.streaming.running_totals import (
    stream_budget_tracker,
    stream_daily_sales,
    stream_top_products,
)
from salesmart.streaming.sales_fact import stream_enriched_sales
from salesmart.streaming.workbook_intake import stream_workbook_intake

__all__ = [
    "stream_budget_tracker",
    "stream_daily_sales",
    "stream_enriched_sales",
    "stream_load_monitor",
    "stream_top_products",
    "stream_workbook_intake",
]

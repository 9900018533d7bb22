"""Sales reporting on Spark: from raw order sheets to a star schema, measures and reports."""

from salesmart.model import SalesModel, lenient_model, strict_model
from salesmart.session import build_session
from salesmart.slicing import SlicedModel, Slicers, Where
from salesmart.years import ReportYears

__all__ = [
    "ReportYears",
    "SalesModel",
    "SlicedModel",
    "Slicers",
    "Where",
    "build_session",
    "lenient_model",
    "strict_model",
]

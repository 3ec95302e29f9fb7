"""Sales-order warehouse on PySpark: from CSV exports to published tables, reports and models."""

__version__ = "0.1.0"

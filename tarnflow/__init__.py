"""PySpark data lake jobs: ingestion, bronze, silver and gold tables, data quality and reports."""

__version__ = "0.1.0"

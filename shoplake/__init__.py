"""A retail data lake on PySpark: daily order loads, audited file ingestion and exploration."""

__version__ = "0.1.0"

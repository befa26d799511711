"""Readers and writers: tables, CSV, partitioned Parquet, the catalog, the raw zone and the web."""

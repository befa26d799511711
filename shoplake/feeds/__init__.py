"""Bulk-read CSV files from the raw zone, where each file can have a different header."""

"""Data quality reports on missing, duplicate and conflicting order data across the lake."""

"""Skew-tolerant DataFrame operators, independent of the order schema and file layout."""

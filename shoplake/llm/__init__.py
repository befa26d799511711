"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` column and, for some operators, a ``source``.
Operators that add columns overwrite any input column with the same name and preserve all other
columns.
"""

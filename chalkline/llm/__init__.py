"""Text corpus preprocessing for language model training: scan, filter, deduplicate, encode, pack.

Per-document operators are column expressions, so they filter or transform rows without a shuffle
and do not depend on other column names. The remaining operators take a DataFrame with ``doc_id``
and ``text`` and ignore any other columns. ``queries`` applies each operator to a data directory.
"""

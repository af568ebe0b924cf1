"""Prepare text corpora for language model training.

Each module provides one DataFrame-to-DataFrame operator, and ``jobs`` applies them to stored
tables. Nothing else in the library depends on this package.

Document operators read ``doc_id`` and ``text`` and handle edge cases consistently. Empty input
produces empty output. Null text is treated as an empty string. IDs may be null or duplicated: rows
are identified by ID and text, and rows that match on both get the same result. Other columns are
never read, regardless of name, but are overwritten if an operator adds a column of the same name.
"""

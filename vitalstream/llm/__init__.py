"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Document tables have an integer ``doc_id`` column and a ``text`` column. Operators return one row
per input row, preserving the input columns and appending their own. An output column replaces any
input column with the same name. Nothing else in the library depends on this package.
"""

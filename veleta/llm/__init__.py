"""Operators that turn a text corpus into training data for language models.

They take DataFrames with a BIGINT ``doc_id`` and a STRING ``text``. Nothing else in the library
depends on this subpackage.
"""

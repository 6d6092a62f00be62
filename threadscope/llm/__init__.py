"""Operators that turn a table of documents into training data for language models.

They read the columns ``doc_id`` and ``text``. Nothing else in the library depends on this subpackage.
"""

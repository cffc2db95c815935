"""Operators that turn a raw text corpus into training data for language models.

All follow the document conventions defined in ``corpus``. Nothing else in the library depends on them.
"""

"""Operators that turn a text corpus into training data for language models.

Every operator processes full texts without truncation. Nothing else in the library
depends on this package.
"""

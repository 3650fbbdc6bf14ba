"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as DataFrame transformations, and ``queries`` applies them to
the tables in a data directory. Nothing else in the library depends on this package.
"""

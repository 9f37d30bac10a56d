"""Operators that turn a large table of texts into training data for language models.

Each module holds one operator over a DataFrame of texts; ``queries`` applies them to the
``documents`` table. Nothing else in the library imports this subpackage.
"""

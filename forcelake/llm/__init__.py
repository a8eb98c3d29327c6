"""Operators that turn a raw corpus into training data: filters, deduplication, repair, mixing, encoding, search.

Nothing else in the library imports this subpackage.
"""

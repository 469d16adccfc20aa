"""Operators that turn a raw text corpus into training data for language models.

This package depends on the library's general helpers, and no other part of the library depends on it.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and preserves all
input columns. An added column replaces any input column of the same name, and empty input produces an empty
result with the usual schema.
"""

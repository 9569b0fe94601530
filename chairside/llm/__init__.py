"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one
operator on DataFrames; ``queries`` applies them to whole stored tables.
"""

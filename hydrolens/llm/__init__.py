"""Operators that turn a document table into training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""

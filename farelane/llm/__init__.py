"""Operators that prepare a text corpus for language model training.

Inputs are DataFrames of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, an operator that adds columns preserves all rows and all other columns, overwrites existing
columns that share a name with its outputs, treats null text as empty and invalid UTF-8 as U+FFFD,
and returns an empty DataFrame with the same output schema for empty input.

The rest of the library does not depend on this package.
"""

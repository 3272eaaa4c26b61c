"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a thin query that applies it
to a table of a tables folder.
"""

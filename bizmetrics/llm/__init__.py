"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator on DataFrames: it takes the documents and the names of
their columns, and returns a new DataFrame. ``jobs`` applies the operators, with their
production settings, to the ``documents`` table of a data folder.
"""

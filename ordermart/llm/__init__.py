"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator on DataFrames and a job that applies it to the
tables of a folder. Nothing else in the library imports this subpackage.
"""

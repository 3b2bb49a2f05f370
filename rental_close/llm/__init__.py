"""Preparation of text and embedding corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that works
on every row it is given. ``jobs`` applies the operators to the stored tables.
"""

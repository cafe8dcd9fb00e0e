"""Preparation of text collections for language-model training, as Spark jobs.

Each module is one operator on DataFrames; ``jobs`` applies them to stored tables.
"""

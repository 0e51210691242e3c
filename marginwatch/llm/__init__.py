"""Preparing text corpora, pages and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of
a data folder.  Nothing else in the package imports this subpackage.
"""

"""Preparing text and vectors for language-model training: filters, deduplication, tokenizers and search.

Every module offers its operator as a function from DataFrame to DataFrame, and a ``run_*`` function
that applies it to the tables of a source folder.
"""

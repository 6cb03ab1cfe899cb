"""Corpus preparation for language model training: filtering, deduplication, redaction, mixing and tokenization.

Operators that add columns preserve every input row and column, and overwrite an existing column only if its
name matches an output column. All other operators read only the columns they specify.
"""

"""Preparing text corpora for language-model training.

Each module holds one operation on a table of texts; ``queries`` applies them
to a folder of tables. Nothing outside this package depends on it.
"""

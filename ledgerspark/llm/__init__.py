"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a thin job of
``(spark, root)`` that applies it to a whole stored table.  Nothing else in
the library imports this subpackage.
"""

"""Operators that prepare text collections for language-model training.

Each module holds one operator as functions of DataFrames, and one job of ``(spark,
tables_dir)`` that applies it to a whole table. Nothing else in the library imports this
subpackage.
"""

"""Operators that prepare text and vectors for language-model training.

Each module holds one operator with its general interface and a thin job of
``(spark, tables_dir)`` that applies it to a whole table with production
settings. The subpackage is optional: nothing else in the library imports it.
"""

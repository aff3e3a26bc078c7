"""Operators for preparing language-model training data: search, de-duplication, filtering, mixing and encoding.

Each module holds one operator with a general interface (DataFrames in, DataFrames out) and one job
of ``(spark, data_dir)`` that applies it to the stored tables. Nothing else in the library imports
this subpackage.
"""

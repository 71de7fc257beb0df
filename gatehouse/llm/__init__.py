"""Preparing text corpora for training language models: one module per operation.

Each operator takes DataFrames and returns a DataFrame. Beside it, a job of
``(spark, tables_dir)`` applies it to the tables of a folder. Nothing else in the library
imports this package.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a DataFrame-in, DataFrame-out function with its
own parameters, and a thin job ``(spark, tables_dir) -> DataFrame`` that applies
it to a whole stored table. Nothing else in the library imports this package.
"""

"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface, and a ``*_job(spark, root)`` function
that applies it to the tables under ``root``. Nothing else in the library imports this package.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and
one thin query of ``(spark, root)`` that applies it to the tables under ``root``.
"""

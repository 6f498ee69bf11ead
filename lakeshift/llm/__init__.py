"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface; ``digests`` applies them
to the tables of a corpus folder and returns comparable rows per document.
"""
